-- For links(a, b) in both directions: the smallest id that reaches each node.
spread (node, smallest) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.smallest)
    FROM spread changed JOIN links ON a = changed.node JOIN recurring.spread known ON known.node = b
    WHERE changed.smallest < known.smallest GROUP BY b
),
components AS (SELECT *, count(*) OVER (PARTITION BY smallest) AS members FROM spread)
