-- INDs among the integer and string columns of the star tables: a value self-join, keeping
-- pairs whose shared distinct values equal the dependent's distinct value count.
WITH cells AS (
  SELECT 'r_regionkey' AS attr, CAST(r_regionkey AS VARCHAR) AS v FROM region
  UNION ALL SELECT 'r_name', r_name FROM region
  UNION ALL SELECT 'n_nationkey', CAST(n_nationkey AS VARCHAR) FROM nation
  UNION ALL SELECT 'n_name', n_name FROM nation
  UNION ALL SELECT 'n_regionkey', CAST(n_regionkey AS VARCHAR) FROM nation
  UNION ALL SELECT 'c_custkey', CAST(c_custkey AS VARCHAR) FROM customer
  UNION ALL SELECT 'c_name', c_name FROM customer
  UNION ALL SELECT 'c_nationkey', CAST(c_nationkey AS VARCHAR) FROM customer
  UNION ALL SELECT 'c_mktsegment', c_mktsegment FROM customer
  UNION ALL SELECT 's_suppkey', CAST(s_suppkey AS VARCHAR) FROM supplier
  UNION ALL SELECT 's_name', s_name FROM supplier
  UNION ALL SELECT 's_nationkey', CAST(s_nationkey AS VARCHAR) FROM supplier
  UNION ALL SELECT 'p_partkey', CAST(p_partkey AS VARCHAR) FROM part
  UNION ALL SELECT 'p_name', p_name FROM part
  UNION ALL SELECT 'p_brand', p_brand FROM part
  UNION ALL SELECT 'p_type', p_type FROM part
  UNION ALL SELECT 'p_size', CAST(p_size AS VARCHAR) FROM part
  UNION ALL SELECT 'o_orderkey', CAST(o_orderkey AS VARCHAR) FROM orders
  UNION ALL SELECT 'o_custkey', CAST(o_custkey AS VARCHAR) FROM orders
  UNION ALL SELECT 'o_orderstatus', o_orderstatus FROM orders
  UNION ALL SELECT 'o_orderpriority', o_orderpriority FROM orders
  UNION ALL SELECT 'l_orderkey', CAST(l_orderkey AS VARCHAR) FROM lineitem
  UNION ALL SELECT 'l_partkey', CAST(l_partkey AS VARCHAR) FROM lineitem
  UNION ALL SELECT 'l_suppkey', CAST(l_suppkey AS VARCHAR) FROM lineitem
  UNION ALL SELECT 'l_linenumber', CAST(l_linenumber AS VARCHAR) FROM lineitem
  UNION ALL SELECT 'l_returnflag', l_returnflag FROM lineitem
  UNION ALL SELECT 'l_linestatus', l_linestatus FROM lineitem),
d AS (SELECT DISTINCT attr, v FROM cells WHERE v IS NOT NULL),
n AS (SELECT attr, count(*) AS n FROM d GROUP BY 1),
shared AS (SELECT a.attr AS dependent, b.attr AS referenced, count(*) AS k
           FROM d a JOIN d b ON a.v = b.v AND a.attr <> b.attr GROUP BY 1, 2)
SELECT s.dependent, s.referenced FROM shared s JOIN n ON n.attr = s.dependent WHERE s.k = n.n
