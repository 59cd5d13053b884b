SELECT o_orderkey, o_custkey,
       CASE WHEN o_custkey % 13 <> 0 THEN 'tier-' || ((o_custkey % 5 + 5) % 5) END AS tier,
       CASE WHEN o_custkey IS NULL THEN 'bad_request'
            WHEN o_custkey % 13 = 0 THEN 'unresolved'
            WHEN o_orderkey = min(o_orderkey) OVER (PARTITION BY o_custkey) THEN 'lookup'
            ELSE 'hit' END AS outcome
FROM orders
