WITH
{{shared/delivery}}
SELECT entry_key, record_no, expected_cells, found_cells,
       if(found_cells < expected_cells, 'too_few', 'too_many') AS problem, record_text
FROM records WHERE found_cells <> expected_cells
