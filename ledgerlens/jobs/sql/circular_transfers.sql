WITH
{{shared/hops}}
SELECT one.sender AS first_card, two.sender AS second_card, three.sender AS third_card,
       count(DISTINCT one.created_at) AS trip_starts, min(one.created_at) AS first_started_at
FROM hops one
JOIN hops two ON two.sender = one.receiver AND two.created_at > one.created_at
             AND two.created_at < one.created_at + INTERVAL 24 HOUR
JOIN hops three ON three.sender = two.receiver AND three.receiver = one.sender
               AND three.created_at > two.created_at
               AND three.created_at <= one.created_at + INTERVAL 24 HOUR
GROUP BY ALL
