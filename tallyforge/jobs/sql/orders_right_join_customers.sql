SELECT c_custkey AS custkey, c_name, c_mktsegment, o_orderkey, o_orderdate, o_totalprice
FROM orders RIGHT JOIN customer ON o_custkey = c_custkey AND o_orderpriority = '1-URGENT'
