"""Identity-graph jobs over bronze transactions, with DuckDB reference SQL (components by a
recursive closure, iterative scores by unrolled rounds)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import graph as gr
from riskloom.plans.common import BRONZE_SQL, load_bronze
from riskloom.session import work_dir
from riskloom.sources.readers import read_table


def identity_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct account-to-device and account-to-IP edges with their transaction counts."""
    return gr.identity_graph(load_bronze(spark, data_dir, ["account_id", "device_id", "ip_address"]))


IDENTITY_GRAPH_SQL = f"""WITH {BRONZE_SQL},
e AS (SELECT 'acct:' || account_id AS src, 'dev:' || device_id AS dst, 'device' AS kind FROM bronze WHERE device_id IS NOT NULL
      UNION ALL SELECT 'acct:' || account_id, 'ip:' || trim(ip_address), 'ip' FROM bronze WHERE ip_address IS NOT NULL)
SELECT src, dst, kind, count(*)::BIGINT AS txn_count FROM e GROUP BY 1, 2, 3"""

GRAPH_SQL = f"""{BRONZE_SQL},
edges AS (SELECT DISTINCT 'acct:' || account_id AS src, 'dev:' || device_id AS dst FROM bronze WHERE device_id IS NOT NULL),
vertices AS (SELECT DISTINCT 'acct:' || account_id AS vertex, 'account' AS kind FROM bronze
             UNION SELECT DISTINCT dst, 'device' FROM edges),
und AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges)"""

COMPONENTS_SQL = f"""{GRAPH_SQL},
reach AS (SELECT * FROM (WITH RECURSIVE r(v, w) AS (SELECT vertex, vertex FROM vertices
                          UNION SELECT r.v, und.dst FROM r JOIN und ON r.w = und.src) SELECT * FROM r)),
comp AS (SELECT v.vertex, v.kind, min(r.w) AS component FROM vertices v JOIN reach r ON r.v = v.vertex GROUP BY 1, 2)"""


def _components(spark: SparkSession, data_dir: str):
    bronze = load_bronze(spark, data_dir, ["account_id", "device_id"])
    vertices, edges = gr.device_graph(bronze)
    return bronze, vertices, edges, gr.connected_components(vertices, edges)


def connected_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the account-device graph, labelled by their smallest vertex."""
    return _components(spark, data_dir)[3].select("vertex", "kind", "component")


CONNECTED_COMPONENTS_SQL = f"WITH {COMPONENTS_SQL} SELECT vertex, kind, component FROM comp"


def ring_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of components, largest, mean size and components over 10 vertices."""
    return gr.ring_summary(_components(spark, data_dir)[3])


RING_SUMMARY_SQL = f"""WITH {COMPONENTS_SQL},
s AS (SELECT component, count(*) AS size FROM comp GROUP BY 1)
SELECT count(*)::BIGINT AS components, max(size)::BIGINT AS largest, round(avg(size), 2) AS mean_size,
       count_if(size > 10)::BIGINT AS over_10 FROM s"""


def ring_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ring's accounts and devices with its size and fraud losses."""
    bronze, _, _, comp = _components(spark, data_dir)
    return gr.ring_members(comp, bronze)


RING_MEMBERS_SQL = f"""WITH {COMPONENTS_SQL},
m AS (SELECT component, list_sort(list(substr(vertex, 6)) FILTER (WHERE kind = 'account')) AS accounts,
             coalesce(list_sort(list(substr(vertex, 5)) FILTER (WHERE kind = 'device')), []) AS devices
      FROM comp GROUP BY 1),
l AS (SELECT c.component, count_if(b.is_fraud = 1)::BIGINT AS fraud_txns,
             coalesce(sum(CASE WHEN b.is_fraud = 1 THEN b.amount END), 0.0) AS fraud_amount
      FROM bronze b JOIN comp c ON c.vertex = 'acct:' || b.account_id GROUP BY 1)
SELECT m.component, len(accounts)::BIGINT AS account_count, len(devices)::BIGINT AS device_count, accounts, devices,
       coalesce(fraud_txns, 0)::BIGINT AS fraud_txns, coalesce(fraud_amount, 0.0) AS fraud_amount
FROM m LEFT JOIN l USING (component) WHERE len(accounts) >= 2"""


def ring_loss_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fraud cases and losses by ring-size band."""
    bronze, _, _, comp = _components(spark, data_dir)
    return gr.ring_loss_concentration(comp, bronze)


RING_LOSS_CONCENTRATION_SQL = f"""WITH {COMPONENTS_SQL},
a AS (SELECT substr(vertex, 6) AS account_id, component FROM comp WHERE kind = 'account'),
n AS (SELECT component, count(*) AS n FROM a GROUP BY 1),
band AS (SELECT a.account_id, CASE WHEN n = 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 20 THEN '6-20' ELSE '21+' END AS band
         FROM a JOIN n USING (component)),
p AS (SELECT band, count_if(is_fraud = 1)::BIGINT AS fraud_txns,
             coalesce(sum(CASE WHEN is_fraud = 1 THEN amount END), 0.0) AS fraud_amount
      FROM bronze JOIN band USING (account_id) GROUP BY 1)
SELECT band, fraud_txns, fraud_amount, fraud_txns / nullif(sum(fraud_txns) OVER (), 0)::DOUBLE AS case_share,
       fraud_amount / nullif(sum(fraud_amount) OVER (), 0) AS loss_share FROM p"""


def graph_degrees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree of every vertex and the degree distribution per kind."""
    bronze = load_bronze(spark, data_dir, ["account_id", "device_id"])
    vertices, edges = gr.device_graph(bronze)
    return gr.degrees(vertices, edges)


DEGREES_SQL = f"""{GRAPH_SQL},
deg AS (SELECT v.vertex, v.kind, count(u.dst)::BIGINT AS degree FROM vertices v LEFT JOIN und u ON u.src = v.vertex GROUP BY 1, 2)"""

GRAPH_DEGREES_SQL = f"""WITH {DEGREES_SQL}
SELECT vertex, kind, degree, (count(*) OVER (PARTITION BY kind, degree))::BIGINT AS vertices_with_degree FROM deg"""


def attach_graph_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's component and the degrees of its account and device."""
    bronze, vertices, edges, comp = _components(spark, data_dir)
    return gr.attach_graph_features(bronze, comp, gr.degrees(vertices, edges))


ATTACH_GRAPH_FEATURES_SQL = f"""WITH {COMPONENTS_SQL},
deg AS (SELECT v.vertex, count(u.dst)::BIGINT AS degree FROM vertices v LEFT JOIN und u ON u.src = v.vertex GROUP BY 1)
SELECT b.transaction_id, c.component, coalesce(da.degree, 0)::BIGINT AS account_degree,
       coalesce(dd.degree, 0)::BIGINT AS device_degree
FROM bronze b LEFT JOIN comp c ON c.vertex = 'acct:' || b.account_id
LEFT JOIN deg da ON da.vertex = 'acct:' || b.account_id LEFT JOIN deg dd ON dd.vertex = 'dev:' || b.device_id"""


def device_account_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per device and account for the 20 most shared devices."""
    return gr.device_account_matrix(load_bronze(spark, data_dir, ["account_id", "device_id"]))


DEVICE_ACCOUNT_MATRIX_SQL = f"""WITH {BRONZE_SQL},
top AS (SELECT device_id FROM bronze WHERE device_id IS NOT NULL GROUP BY 1
        ORDER BY count(DISTINCT account_id) DESC, device_id LIMIT 20)
SELECT device_id, account_id, count(*)::BIGINT AS txns FROM bronze WHERE device_id IN (SELECT device_id FROM top)
GROUP BY 1, 2"""


def pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of accounts and devices, 10 rounds at damping 0.85."""
    bronze = load_bronze(spark, data_dir, ["account_id", "device_id"])
    vertices, edges = gr.device_graph(bronze)
    return gr.pagerank(vertices, edges)


def _pagerank_sql(rounds: int = 10, d: float = 0.85) -> str:
    parts = [f"""{DEGREES_SQL},
n AS (SELECT count(*)::DOUBLE AS n FROM vertices),
pr0 AS (SELECT vertex, degree, 1.0 / n AS rank FROM deg, n)"""]
    for i in range(1, rounds + 1):
        parts.append(f"""pr{i} AS (SELECT p.vertex, p.degree,
    (1 - {d}) / n.n + {d} * (coalesce(inflow.s, 0) + (SELECT coalesce(sum(rank), 0) FROM pr{i - 1} WHERE degree = 0) / n.n) AS rank
  FROM pr{i - 1} p CROSS JOIN n LEFT JOIN (SELECT u.dst AS vertex, sum(q.rank / q.degree) AS s
                             FROM und u JOIN pr{i - 1} q ON q.vertex = u.src GROUP BY 1) inflow ON inflow.vertex = p.vertex)""")
    return "WITH " + ",\n".join(parts) + f"\nSELECT vertex, rank FROM pr{rounds}"


PAGERANK_SQL = _pagerank_sql()


def fraud_seeds(bronze: DataFrame) -> DataFrame:
    return bronze.where(F.col("is_fraud") == 1).select(gr.account_vertex().alias("vertex")).distinct()


def propagate_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud risk spread from known fraudulent accounts through shared devices, five steps."""
    bronze = load_bronze(spark, data_dir, ["account_id", "device_id"])
    vertices, edges = gr.device_graph(bronze)
    return gr.propagate_risk(vertices, edges, fraud_seeds(bronze))


def _propagate_sql(steps: int = 5) -> str:
    parts = [f"""{GRAPH_SQL},
seeds AS (SELECT DISTINCT 'acct:' || account_id AS vertex FROM bronze WHERE is_fraud = 1),
s0 AS (SELECT v.vertex, s.vertex IS NOT NULL AS seed, CASE WHEN s.vertex IS NOT NULL THEN 1.0 ELSE 0.0 END AS risk
       FROM vertices v LEFT JOIN seeds s ON s.vertex = v.vertex)"""]
    for i in range(1, steps + 1):
        parts.append(f"""s{i} AS (SELECT p.vertex, p.seed, CASE WHEN p.seed THEN 1.0 ELSE coalesce(nb.m, 0.0) END AS risk
  FROM s{i - 1} p LEFT JOIN (SELECT u.src AS vertex, avg(q.risk) AS m FROM und u JOIN s{i - 1} q ON q.vertex = u.dst
                             GROUP BY 1) nb ON nb.vertex = p.vertex)""")
    return "WITH " + ",\n".join(parts) + f"\nSELECT vertex, risk FROM s{steps}"


PROPAGATE_RISK_SQL = _propagate_sql()


def snowball_from_fraud_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices within two hops of accounts with chargeback-confirmed fraud."""
    bronze = load_bronze(spark, data_dir, ["account_id", "device_id"])
    labels = read_table(spark, data_dir, "fraud_labels").where((F.col("label") == 1) & (F.col("source") == "chargeback"))
    seeds = bronze.join(labels.select("transaction_id"), "transaction_id", "left_semi").select(
        gr.account_vertex().alias("vertex")).distinct()
    _, edges = gr.device_graph(bronze)
    return gr.snowball(edges, seeds, 2)


SNOWBALL_FROM_FRAUD_SQL = f"""WITH {GRAPH_SQL},
seeds AS (SELECT DISTINCT 'acct:' || b.account_id AS vertex FROM bronze b JOIN fraud_labels l
          ON l.transaction_id = b.transaction_id WHERE l.label = 1 AND l.source = 'chargeback'),
h1 AS (SELECT DISTINCT u.dst AS vertex FROM seeds s JOIN und u ON u.src = s.vertex),
h2 AS (SELECT DISTINCT u.dst AS vertex FROM h1 JOIN und u ON u.src = h1.vertex)
SELECT vertex, 0 AS distance FROM seeds
UNION ALL SELECT vertex, 1 FROM h1 WHERE vertex NOT IN (SELECT vertex FROM seeds)
UNION ALL SELECT vertex, 2 FROM h2 WHERE vertex NOT IN (SELECT vertex FROM seeds) AND vertex NOT IN (SELECT vertex FROM h1)"""


def clustering_coefficient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangle density among accounts sharing devices with at most 50 accounts; the ignored hub
    devices and their account counts are written as a JSON report."""
    from riskloom.session import work_dir
    from riskloom.sources.writers import write_report
    coefficients, hubs = gr.clustering_coefficient(load_bronze(spark, data_dir, ["account_id", "device_id"]))
    write_report(hubs, work_dir(spark, "clustering") + "/ignored_hubs")
    return coefficients


def ignored_hub_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hub devices that the clustering coefficient leaves out, with their account counts."""
    path = work_dir(spark, "hub-devices")
    gr.hub_devices(load_bronze(spark, data_dir, ["account_id", "device_id"])).write.parquet(path)
    return spark.read.parquet(path)


IGNORED_HUB_DEVICES_SQL = f"""WITH {BRONZE_SQL}
SELECT device_id, count(DISTINCT account_id) AS account_count FROM bronze WHERE device_id IS NOT NULL
GROUP BY device_id HAVING count(DISTINCT account_id) > 50"""


CLUSTERING_COEFFICIENT_SQL = f"""WITH {BRONZE_SQL},
p AS (SELECT DISTINCT account_id, device_id FROM bronze WHERE device_id IS NOT NULL),
ok AS (SELECT device_id FROM p GROUP BY 1 HAVING count(*) <= 50),
l AS (SELECT DISTINCT a.account_id AS a, b.account_id AS b FROM p a JOIN p b ON a.device_id = b.device_id
      WHERE a.account_id <> b.account_id AND a.device_id IN (SELECT device_id FROM ok)),
deg AS (SELECT a, count(*)::BIGINT AS degree FROM l GROUP BY 1),
tri AS (SELECT x.a, count(*)::BIGINT / 2 AS t FROM l x JOIN l y ON x.a = y.a AND x.b <> y.b
        JOIN l z ON z.a = x.b AND z.b = y.b GROUP BY 1)
SELECT deg.a AS account_id, degree, coalesce(t, 0)::BIGINT AS triangles,
       CASE WHEN degree >= 2 THEN coalesce(t, 0) / (degree * (degree - 1) / 2.0) END AS coefficient
FROM deg LEFT JOIN tri ON tri.a = deg.a"""


def neighbour_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's fraud rate and that of the accounts one and two shared devices away, as input for graph models."""
    return gr.neighbour_features(load_bronze(spark, data_dir))


NEIGHBOUR_FEATURES_SQL = f"""WITH {BRONZE_SQL},
p AS (SELECT DISTINCT account_id, device_id FROM bronze WHERE device_id IS NOT NULL),
x AS (SELECT account_id, avg(is_fraud::DOUBLE) AS x FROM bronze GROUP BY 1),
h1 AS (SELECT DISTINCT a.account_id AS a, b.account_id AS b FROM p a JOIN p b USING (device_id) WHERE a.account_id <> b.account_id),
h2 AS (SELECT DISTINCT f.a, s.b FROM h1 f JOIN h1 s ON s.a = f.b WHERE f.a <> s.b EXCEPT SELECT a, b FROM h1),
m1 AS (SELECT a, count(*) AS n, avg(x) AS m FROM h1 JOIN x ON x.account_id = b GROUP BY 1),
m2 AS (SELECT a, count(*) AS n, avg(x) AS m FROM h2 JOIN x ON x.account_id = b GROUP BY 1)
SELECT x.account_id, x.x, coalesce(m1.n, 0)::BIGINT AS hop1_count, m1.m AS hop1_mean,
       coalesce(m2.n, 0)::BIGINT AS hop2_count, m2.m AS hop2_mean
FROM x LEFT JOIN m1 ON m1.a = x.account_id LEFT JOIN m2 ON m2.a = x.account_id"""
