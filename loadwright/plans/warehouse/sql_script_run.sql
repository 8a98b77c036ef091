SELECT c_mktsegment AS segment, CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month, count(*) AS orders,
       count(DISTINCT o_custkey) AS customers, sum(o_totalprice) AS total_price
FROM orders LEFT JOIN customer ON c_custkey = o_custkey
WHERE o_orderdate >= TIMESTAMP '1997-01-01' AND o_orderpriority <> 'x'';--'
GROUP BY ALL
