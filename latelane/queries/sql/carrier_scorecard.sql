WITH rates AS (
    SELECT shipping_mode, market, grouping(market) = 1 AS overall, {{late_pct}} AS rate
    FROM {{lines}}
    GROUP BY GROUPING SETS ((shipping_mode, market), (shipping_mode))
)
SELECT shipping_mode,
       max(rate) FILTER (market = 'Aurvane') AS aurvane,
       max(rate) FILTER (market = 'Belmorra') AS belmorra,
       max(rate) FILTER (market = 'Cendrath') AS cendrath,
       max(rate) FILTER (market = 'Dovrelle') AS dovrelle,
       max(rate) FILTER (market = 'Elsunia') AS elsunia,
       max(rate) FILTER (overall) AS all_markets
FROM rates
GROUP BY ALL
