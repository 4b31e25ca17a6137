WITH postings AS (
    SELECT DISTINCT id, from_card_id, to_card_id, amount, created_at FROM bank_transactions
    WHERE lower(rtrim(status, ' ')) = 'success' AND amount IS NOT NULL AND created_at IS NOT NULL
),
monthly AS (
    SELECT card_id, date_trunc('month', created_at)::DATE AS month_start,
           count(paid) AS out_count, coalesce(sum(paid), 0) AS paid_out,
           count(got) AS in_count, coalesce(sum(got), 0) AS got_in
    FROM (
        SELECT from_card_id AS card_id, created_at, amount AS paid, NULL AS got FROM postings
        UNION ALL SELECT to_card_id, created_at, NULL, amount FROM postings
    )
    WHERE card_id IS NOT NULL GROUP BY ALL
)
SELECT card_id, month_start, out_count, paid_out::DOUBLE AS money_out, in_count,
       got_in::DOUBLE AS money_in,
       (sum(got_in - paid_out) OVER (PARTITION BY card_id ORDER BY month_start))::DOUBLE
           AS running_net
FROM monthly
