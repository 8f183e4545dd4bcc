"""The account-to-device identity graph and its analytics: connected components, degrees, rings,
PageRank, risk propagation, hop-limited search and triangle density.

Vertices are prefixed by kind ('acct:', 'dev:', 'ip:') so ids of different kinds never
collide. Iterative algorithms cut their lineage with ``checkpoint()`` into the shared
checkpoint folder of the session, so a lost executor recomputes one round, not the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import mean_of_flag, safe_ratio
from riskloom.session import checkpoint_dir


def account_vertex(c: str = "account_id") -> F.Column:
    return F.concat(F.lit("acct:"), F.col(c))


def device_vertex(c: str = "device_id") -> F.Column:
    return F.concat(F.lit("dev:"), F.col(c))


def identity_graph(bronze: DataFrame) -> DataFrame:
    """Distinct account-to-device and account-to-IP edges with the rows that give them."""
    dev = bronze.where(F.col("device_id").isNotNull()).select(
        account_vertex().alias("src"), device_vertex().alias("dst"), F.lit("device").alias("kind"))
    ip = bronze.where(F.col("ip_address").isNotNull()).select(
        account_vertex().alias("src"), F.concat(F.lit("ip:"), F.trim(F.col("ip_address"))).alias("dst"),
        F.lit("ip").alias("kind"))
    return dev.unionByName(ip).groupBy("src", "dst", "kind").agg(F.count(F.lit(1)).alias("txn_count"))


def device_graph(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices(vertex, kind), edges(src, dst)) of the account-device graph; every account is a
    vertex, devices only when non-null; edges are distinct account-to-device pairs."""
    # One distinct (account, device) pass feeds both the account vertices and the edges.
    pairs = bronze.select("account_id", "device_id").distinct()
    accounts = pairs.select(account_vertex().alias("vertex")).distinct().withColumn("kind", F.lit("account"))
    edges = pairs.where(F.col("device_id").isNotNull()).select(account_vertex().alias("src"), device_vertex().alias("dst"))
    devices = edges.select(F.col("dst").alias("vertex")).distinct().withColumn("kind", F.lit("device"))
    return accounts.unionByName(devices), edges


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _signature(edges: DataFrame) -> tuple:
    """(row count, sum of 64-bit row hashes) of an edge set: one partial aggregation."""
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Undirected components labelled by their smallest vertex id: (vertex, component).

    Alternates the large-star and small-star operations (Kiveris et al., 2014) until the
    edge set stops changing, which takes O(log^2 n) rounds; each round is a few
    aggregations and joins, and its result is checkpointed. There is no round cap
    unless ``max_rounds`` is given, in which case not converging raises.
    """
    e = _cut(_undirected(edges))
    sig = _signature(e)
    rounds = 0
    while True:
        rounds += 1
        # Large star: every neighbour larger than u links to the minimum of u's closed neighbourhood.
        m = e.groupBy("src").agg(F.min("dst").alias("_m"))
        m = m.withColumn("_m", F.least(F.col("src"), F.col("_m")))
        large = e.join(m, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"),
                                                                             F.col("_m").alias("dst"))
        large = _undirected(large)
        # Small star: u and its smaller neighbours link to the minimum of that set.
        smaller = large.where(F.col("dst") < F.col("src"))
        ms = smaller.groupBy("src").agg(F.min("dst").alias("_m"))
        small_nb = smaller.join(ms, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
        small_self = ms.select("src", F.col("_m").alias("dst"))
        nxt = _cut(_undirected(small_nb.unionByName(small_self)))
        nsig = _signature(nxt)
        # Equal size and hash sum is checked exactly before stopping.
        same = nsig == sig and nxt.exceptAll(e).isEmpty() and e.exceptAll(nxt).isEmpty()
        e, sig = nxt, nsig
        if same:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = e.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("component"))
    return (vertices.join(labels.withColumnRenamed("src", "vertex"), "vertex", "left")
            .withColumn("component", F.coalesce(F.col("component"), F.col("vertex"))))


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct-neighbour degree of every vertex and how many vertices of its kind share it."""
    und = _undirected(edges)
    deg = und.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("degree"))
    per = vertices.join(deg, "vertex", "left").withColumn("degree", F.coalesce(F.col("degree"), F.lit(0)).cast("long"))
    dist = per.groupBy("kind", "degree").agg(F.count(F.lit(1)).alias("vertices_with_degree"))
    return per.join(dist, ["kind", "degree"], "inner").select("vertex", "kind", "degree", "vertices_with_degree")


def ring_summary(components: DataFrame) -> DataFrame:
    """Number of components, largest, mean size (2 places) and components over 10 vertices."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.agg(F.count(F.lit(1)).alias("components"), F.max("size").alias("largest"),
                     F.round(F.avg("size"), 2).alias("mean_size"), F.count_if(F.col("size") > 10).alias("over_10"))


def account_components(components: DataFrame) -> DataFrame:
    """(account_id, component) for account vertices."""
    return components.where(F.col("kind") == "account").select(
        F.expr("substring(vertex, 6)").alias("account_id"), "component")


def ring_members(components: DataFrame, bronze: DataFrame) -> DataFrame:
    """Rings (components with two or more accounts) with sorted member ids and fraud losses.

    The member arrays are the requested output; a component as large as a shared kiosk
    produces one large row, built by a partial-then-final set aggregation.
    """
    members = components.groupBy("component").agg(
        F.array_sort(F.collect_list(F.when(F.col("kind") == "account", F.expr("substring(vertex, 6)")))).alias("accounts"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == "device", F.expr("substring(vertex, 5)")))).alias("devices"))
    members = members.where(F.size("accounts") >= 2)
    losses = (bronze.join(account_components(components), "account_id", "inner")
              .groupBy("component").agg(F.count_if(F.col("is_fraud") == 1).alias("fraud_txns"),
                                         F.coalesce(F.sum(F.when(F.col("is_fraud") == 1, F.col("amount"))),
                                                    F.lit(0.0)).alias("fraud_amount")))
    return members.join(losses, "component", "left").select(
        "component", F.size("accounts").cast("long").alias("account_count"),
        F.size("devices").cast("long").alias("device_count"), "accounts", "devices",
        F.coalesce(F.col("fraud_txns"), F.lit(0)).cast("long").alias("fraud_txns"),
        F.coalesce(F.col("fraud_amount"), F.lit(0.0)).alias("fraud_amount"))


def ring_loss_concentration(components: DataFrame, bronze: DataFrame) -> DataFrame:
    """Share of fraud cases and losses by the account-count band of each account's component."""
    acc = account_components(components)
    size = acc.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    band = (F.when(F.col("n") == 1, "1").when(F.col("n") <= 5, "2-5").when(F.col("n") <= 20, "6-20").otherwise("21+"))
    acc = acc.join(size, "component").select("account_id", band.alias("band"))
    per = bronze.join(acc, "account_id", "inner").groupBy("band").agg(
        F.count_if(F.col("is_fraud") == 1).alias("fraud_txns"),
        F.coalesce(F.sum(F.when(F.col("is_fraud") == 1, F.col("amount"))), F.lit(0.0)).alias("fraud_amount"))
    # One row per band (at most four), so a window over all of them is cheap.
    every = Window.partitionBy()
    return per.select("band", "fraud_txns", "fraud_amount",
                      safe_ratio(F.col("fraud_txns"), F.sum("fraud_txns").over(every)).alias("case_share"),
                      safe_ratio(F.col("fraud_amount"), F.sum("fraud_amount").over(every)).alias("loss_share"))


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, iterations: int = 10) -> DataFrame:
    """PageRank with edges in both directions; the rank of vertices without edges is spread evenly.

    The edge list is materialised once; each step is one join and one aggregation, and
    the rank table is checkpointed after each, because a step reads it twice.
    """
    und = _cut(_undirected(edges))
    deg = und.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    n = vertices.count()
    if n == 0:
        return vertices.select("vertex", F.lit(None).cast("double").alias("rank"))
    ranks = _cut(vertices.select("vertex").join(deg.withColumnRenamed("src", "vertex"), "vertex", "left")
                 .withColumn("deg", F.coalesce(F.col("deg"), F.lit(0))).withColumn("rank", F.lit(1.0 / n)))
    for _ in range(iterations):
        dangling = ranks.where(F.col("deg") == 0).select(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = (und.join(ranks.where(F.col("deg") > 0).select(F.col("vertex").alias("src"),
                                                                 (F.col("rank") / F.col("deg")).alias("c")), "src")
                   .groupBy(F.col("dst").alias("vertex")).agg(F.sum("c").alias("inflow")))
        base = (1 - damping) / n + damping * dangling / n
        nxt = ranks.join(contrib, "vertex", "left").select(
            "vertex", "deg", (base + damping * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"))
        ranks = _cut(nxt)
    return ranks.select("vertex", "rank")


def propagate_risk(vertices: DataFrame, edges: DataFrame, seeds: DataFrame, steps: int = 5) -> DataFrame:
    """Synchronous mean-of-neighbours risk spreading with seeds fixed at 1.0 and vertices
    without neighbours at 0. The edge list is materialised once."""
    und = _cut(_undirected(edges))
    seed_set = seeds.select("vertex").distinct().withColumn("seed", F.lit(True))
    state = vertices.select("vertex").join(seed_set, "vertex", "left").withColumn(
        "seed", F.coalesce(F.col("seed"), F.lit(False))).withColumn(
        "risk", F.when(F.col("seed"), 1.0).otherwise(0.0))
    state = _cut(state)
    for _ in range(steps):
        mean_nb = (und.join(state.select(F.col("vertex").alias("dst"), "risk"), "dst")
                   .groupBy(F.col("src").alias("vertex")).agg(F.avg("risk").alias("nb")))
        state = _cut(state.join(mean_nb, "vertex", "left").select(
            "vertex", "seed", F.when(F.col("seed"), 1.0).otherwise(F.coalesce(F.col("nb"), F.lit(0.0))).alias("risk")))
    return state.select("vertex", "risk")


def snowball(edges: DataFrame, seeds: DataFrame, hops: int = 2) -> DataFrame:
    """Vertices within ``hops`` of the seeds with their shortest distance (breadth-first frontier)."""
    und = _cut(_undirected(edges))
    seen = seeds.select("vertex").distinct().withColumn("distance", F.lit(0))
    frontier = seen
    for h in range(1, hops + 1):
        nxt = (frontier.join(und.withColumnRenamed("src", "vertex"), "vertex").select(F.col("dst").alias("vertex"))
               .distinct().join(seen, "vertex", "left_anti").withColumn("distance", F.lit(h)))
        nxt = _cut(nxt)
        seen = seen.unionByName(nxt)
        frontier = nxt
    return seen.select("vertex", F.col("distance").cast("int"))


def account_device_pairs(bronze: DataFrame) -> DataFrame:
    return bronze.where(F.col("device_id").isNotNull()).select("account_id", "device_id").distinct()


def hub_devices(bronze: DataFrame, hub_limit: int = 50) -> DataFrame:
    """Devices used by more than ``hub_limit`` distinct accounts, with their account_count."""
    return account_device_pairs(bronze).groupBy("device_id").agg(F.count(F.lit(1)).alias("account_count")).where(
        F.col("account_count") > hub_limit)


def clustering_coefficient(bronze: DataFrame, hub_limit: int = 50) -> tuple[DataFrame, DataFrame]:
    """(per-account triangle density, ignored hub devices).

    Accounts are linked when they share a device with at most ``hub_limit`` accounts;
    hubs are reported and left out, so each device contributes at most
    hub_limit^2 pairs. Triangles are counted once per edge orientation by the
    degree-ordered wedge join.
    """
    pairs = account_device_pairs(bronze)
    counts = pairs.groupBy("device_id").agg(F.count(F.lit(1)).alias("accounts"))
    hubs = counts.where(F.col("accounts") > hub_limit)
    usable = pairs.join(counts.where(F.col("accounts") <= hub_limit).select("device_id"), "device_id", "left_semi")
    a = usable.select("device_id", F.col("account_id").alias("a"))
    b = usable.select("device_id", F.col("account_id").alias("b"))
    links = a.join(b, "device_id").where(F.col("a") < F.col("b")).select("a", "b").distinct()
    und = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    deg = und.groupBy("a").agg(F.count(F.lit(1)).alias("degree"))
    # Orient every link from lower to higher (degree, id), so each wedge is listed once at its lowest vertex.
    ranked = links.join(deg.withColumnRenamed("degree", "da"), "a").join(
        deg.select(F.col("a").alias("b"), F.col("degree").alias("db")), "b")
    fwd = ranked.select(F.when(F.struct("da", "a") < F.struct("db", "b"), F.col("a")).otherwise(F.col("b")).alias("u"),
                        F.when(F.struct("da", "a") < F.struct("db", "b"), F.col("b")).otherwise(F.col("a")).alias("v"))
    wedges = fwd.alias("x").join(fwd.alias("y"), F.col("x.u") == F.col("y.u")).where(F.col("x.v") < F.col("y.v")) \
        .select(F.col("x.u").alias("u"), F.col("x.v").alias("v"), F.col("y.v").alias("w"))
    closing = und.select(F.col("a").alias("v"), F.col("b").alias("w"))
    tri = wedges.join(closing, ["v", "w"], "left_semi")
    per_vertex = tri.select(F.explode(F.array("u", "v", "w")).alias("a")).groupBy("a").agg(
        F.count(F.lit(1)).alias("triangles"))
    out = deg.join(per_vertex, "a", "left").select(
        F.col("a").alias("account_id"), "degree", F.coalesce(F.col("triangles"), F.lit(0)).cast("long").alias("triangles"))
    coef = F.when(F.col("degree") >= 2, F.col("triangles") / (F.col("degree") * (F.col("degree") - 1) / 2.0))
    return out.withColumn("coefficient", coef), hubs


def device_account_matrix(bronze: DataFrame, top: int = 20) -> DataFrame:
    """Transactions per (device, account) for the ``top`` devices by distinct accounts (ties by id)."""
    usage = bronze.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count_distinct("account_id").alias("n"))
    chosen = usage.orderBy(F.col("n").desc(), F.col("device_id").asc()).limit(top).select("device_id")
    return (bronze.join(F.broadcast(chosen), "device_id", "left_semi")
            .groupBy("device_id", "account_id").agg(F.count(F.lit(1)).alias("txns")))


def attach_graph_features(bronze: DataFrame, components: DataFrame, degree_table: DataFrame) -> DataFrame:
    """Each transaction's component, its account's device count and its device's account count."""
    comp = account_components(components)
    acct_deg = degree_table.where(F.col("kind") == "account").select(
        F.expr("substring(vertex, 6)").alias("account_id"), F.col("degree").alias("account_degree"))
    dev_deg = degree_table.where(F.col("kind") == "device").select(
        F.expr("substring(vertex, 5)").alias("device_id"), F.col("degree").alias("device_degree"))
    return (bronze.select("transaction_id", "account_id", "device_id")
            .join(comp, "account_id", "left").join(acct_deg, "account_id", "left").join(dev_deg, "device_id", "left")
            .select("transaction_id", "component", F.coalesce("account_degree", F.lit(0)).cast("long").alias("account_degree"),
                    F.coalesce("device_degree", F.lit(0)).cast("long").alias("device_degree")))


def account_fraud_rate(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("account_id").agg(mean_of_flag("is_fraud").alias("x"))


def neighbour_features(bronze: DataFrame, hub_limit: int = 50) -> DataFrame:
    """Mean fraud rate of the accounts one and two device-hops away from each account.

    One row per account: account_id, x (its own rate), and count and mean x of the accounts that share a device with it
    (hop1) and of those that share one with these but not with it (hop2). Nothing is left out, also not behind devices
    that a large part of all accounts use.

    Accounts behind a device with more than ``hub_limit`` accounts (a hub) are never paired. What an account reaches through
    hubs depends only on which hubs it uses itself and which the accounts use that it shares a small device with. Accounts alike in
    both form a class; classes are counted and summed once and compared with each other. Only links through small
    devices are followed account by account, and they add what no hub reaches.
    """
    x = account_fraud_rate(bronze)
    pairs = account_device_pairs(bronze)
    hubs = hub_devices(bronze, hub_limit).select("device_id")
    none = F.array().cast("array<string>")

    def hubs_by(rows: DataFrame, key: str, name: str) -> DataFrame:
        return rows.groupBy(key).agg(F.array_sort(F.collect_set("device_id")).alias(name))

    at_hub = pairs.join(hubs, "device_id", "left_semi")
    small = pairs.join(hubs, "device_id", "left_anti")
    # Accounts with a small device in common, each account with itself included.
    near = _cut(small.select("device_id", F.col("account_id").alias("a")).join(
        small.select("device_id", F.col("account_id").alias("b")), "device_id").select("a", "b").unionByName(
        x.select(F.col("account_id").alias("a"), F.col("account_id").alias("b"))).distinct())

    own = hubs_by(at_hub, "account_id", "own")
    nearby = hubs_by(near.join(at_hub.withColumnRenamed("account_id", "b"), "b"), "a", "nearby").withColumnRenamed("a", "account_id")
    # Every hub that shares an account with a hub, itself included.
    linked = hubs_by(at_hub.withColumnRenamed("device_id", "hub").join(at_hub, "account_id").select("hub", "device_id").distinct(), "hub", "linked")
    places = x.join(own, "account_id", "left").join(nearby, "account_id", "left").select(
        "account_id", "x", *[F.coalesce(c, none).alias(c) for c in ("own", "nearby")])
    places = places.withColumn("class", F.sha2(F.to_json(F.struct("own", "nearby")), 256))
    classes = _cut(places.where(F.size("nearby") > 0).groupBy("class", "own", "nearby").agg(
        F.count(F.lit(1)).alias("n"), F.count("x").alias("rated"), F.coalesce(F.sum("x"), F.lit(0.0)).alias("total")))
    further = classes.select("class", F.explode("own").alias("hub")).join(linked, "hub").select(
        "class", F.explode("linked").alias("device_id"))
    # The hubs used by an account's neighbours: all accounts at these are at most two hops away.
    reach = hubs_by(further.unionByName(classes.select("class", F.explode("nearby").alias("device_id"))), "class", "reach")
    asking = classes.select("class", "own").join(reach, "class")

    first, second = F.arrays_overlap("own_b", "own"), F.arrays_overlap("own_b", "reach") | F.arrays_overlap("nearby_b", "own")
    there = classes.select(F.col("class").alias("class_b"), F.col("own").alias("own_b"), F.col("nearby").alias("nearby_b"), "n", "rated", "total")
    met = asking.withColumn("hub", F.explode("reach")).join(there.withColumn("hub", F.explode("nearby_b")), "hub").drop("hub").where(
        second).dropDuplicates(["class", "class_b"])

    def sums(hop: int, condition: F.Column) -> list[F.Column]:
        return [F.coalesce(F.sum(F.when(condition, F.col(c))), F.lit(0)).alias(f"{c}{hop}") for c in ("n", "rated", "total")]

    through_hubs = met.groupBy("class").agg(*sums(1, first), *sums(2, second))

    steps = near.withColumn("hop", F.lit(1)).unionByName(near.withColumnRenamed("b", "c").join(
        near.select(F.col("a").alias("c"), "b"), "c").select("a", "b").withColumn("hop", F.lit(2))).groupBy("a", "b").agg(F.min("hop").alias("hop"))
    here = places.select(F.col("account_id").alias("a"), "class", "own").join(reach, "class", "left").select(
        "a", "own", F.coalesce("reach", none).alias("reach"))
    ends = places.select(F.col("account_id").alias("b"), F.col("own").alias("own_b"), F.col("nearby").alias("nearby_b"),
                         F.lit(1).alias("n"), F.col("x").isNotNull().cast("int").alias("rated"), F.coalesce("x", F.lit(0.0)).alias("total"))
    one_by_one = steps.join(here, "a").join(ends, "b").groupBy(F.col("a").alias("account_id")).agg(
        *sums(1, (F.col("hop") == 1) & ~first), *sums(2, ~second))

    found = places.join(through_hubs, "class", "left").join(
        one_by_one.select("account_id", *[F.col(f"{c}{h}").alias(f"{c}{h}_small") for h in (1, 2) for c in ("n", "rated", "total")]),
        "account_id", "left")
    within = {f"{c}{h}": F.coalesce(f"{c}{h}", F.lit(0)) + F.coalesce(f"{c}{h}_small", F.lit(0)) for h in (1, 2) for c in ("n", "rated", "total")}
    itself = {"n": F.lit(1), "rated": F.col("x").isNotNull().cast("int"), "total": F.coalesce("x", F.lit(0.0))}
    hop1 = {c: within[f"{c}1"] - itself[c] for c in itself}
    hop2 = {c: within[f"{c}2"] - within[f"{c}1"] for c in itself}
    return found.select("account_id", "x", *[column for name, hop in (("hop1", hop1), ("hop2", hop2)) for column in (
        hop["n"].cast("long").alias(f"{name}_count"),
        F.when(hop["rated"] > 0, hop["total"] / hop["rated"]).alias(f"{name}_mean"))])
