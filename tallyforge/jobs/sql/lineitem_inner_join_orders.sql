SELECT l_orderkey AS orderkey, l_linenumber, l_partkey, l_extendedprice, o_custkey, o_orderdate
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
