"""Class rebalancing: SMOTE, Tomek links, edited nearest neighbours, undersampling.

Methods follow Chawla et al. (2002) for SMOTE, Tomek (1976) for links, and Wilson (1972)
for the edited nearest-neighbour rule, as combined by Batista et al. (2004). Synthetic
rows are placed at x + u (n - x), with n one of x's k nearest same-class neighbours.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgrade.functions.columns import uniform
from callgrade.operators.grading import small_lookup
from callgrade.operators.models import kmeans
from callgrade.operators.neighbors import knn
from callgrade.operators.sampling import exact_sample_per_class

FEATURES = ["googRtt", "PL", "Nacks", "Plis"]
OVERSAMPLE_TARGETS = {0: 8000, 1: 7600, 2: 9500, 4: 7800, 6: 10500, 7: 7700, 8: 9000}
UNDERSAMPLE_TARGETS = {3: 11000, 5: 10500, 9: 10000}
#: Cells in which parents of synthetic rows are numbered, each by one task.
ID_CELLS = 4096


def _no_null(df: DataFrame, features: list[str]) -> DataFrame:
    cond = None
    for c in features:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


def interpolate_rows(parents: DataFrame, points: DataFrame, features: list[str], id_col: str, seed: int,
                     direction: str = "toward") -> DataFrame:
    """Synthesize one row per parent row: ``parents`` has (_pid, _copy, neighbor_id); features come from ``points``."""
    x = points.select(F.col(id_col).alias("_pid"), *[F.col(c).cast("double").alias(f"_x_{c}") for c in features])
    n = points.select(F.col(id_col).alias("neighbor_id"),
                      *[F.col(c).cast("double").alias(f"_n_{c}") for c in features])
    u = uniform(seed, "interpolate", "_pid", "_copy")
    sign = 1.0 if direction == "toward" else -1.0
    joined = parents.join(x, "_pid").join(n, "neighbor_id").withColumn("_u", u)
    return joined.select(
        "_pid", "_copy",
        *[(F.col(f"_x_{c}") + F.col("_u") * sign * (F.col(f"_n_{c}") - F.col(f"_x_{c}"))).alias(c) for c in features])


def pick_neighbors(parents: DataFrame, edges: DataFrame, id_col: str, seed: int) -> DataFrame:
    """For each (_pid, _copy), one of the parent's neighbours, drawn uniformly by hash."""
    avail = edges.groupBy(F.col(id_col).alias("_pid")).agg(F.max("rank").alias("_kk"))
    drawn = parents.join(avail, "_pid").withColumn(
        "rank", (F.floor(uniform(seed, "neighbor", "_pid", "_copy") * F.col("_kk")) + 1).cast("int"))
    return drawn.join(edges.select(F.col(id_col).alias("_pid"), "rank", "neighbor_id"), ["_pid", "rank"]) \
        .select("_pid", "_copy", "neighbor_id")


def smote_to_targets(df: DataFrame, targets: dict[int, int] = OVERSAMPLE_TARGETS, k: int = 5, seed: int = 42,
                     features: list[str] = FEATURES, id_col: str = "row_id", label: str = "label",
                     point_id: str | None = None) -> DataFrame:
    """Grow each listed class with c >= 2 rows free of nulls to ``target`` rows with synthetic samples.

    Every input row passes through (``synthetic`` false). Each class row gets
    (target - c) div c synthetic children, and an exact random (target - c) mod c of them
    one more, so the class ends at exactly ``target``. Synthetic rows have a null id;
    with ``point_id`` every row also gets a unique id in that column (synthetic ones
    negative, made from the parent's number and the copy's) for later neighbour searches.
    Ids of the input must be unique and not negative.
    """
    spark = df.sparkSession
    clean = _no_null(df, features)
    tdf = spark.createDataFrame([(int(a), int(b)) for a, b in targets.items()], f"{label} int, target long")
    sizes = clean.groupBy(label).agg(F.count("*").alias("_c"))
    plan = small_lookup(sizes.join(tdf, label).filter((F.col("_c") >= 2) & (F.col("_c") < F.col("target")))
                        .select(label, "_c", "target",
                                F.floor((F.col("target") - F.col("_c")) / F.col("_c")).cast("long").alias("_q"),
                                (F.pmod(F.col("target") - F.col("_c"), F.col("_c"))).cast("long").alias("take")))
    grow = clean.join(plan.select(label), label, "left_semi")
    extra = exact_sample_per_class(grow, plan.select(label, "take"), seed, "smote_extra", id_col, label) \
        .select(F.col(id_col).alias("_xid"))
    with_quota = grow.join(plan.select(label, "_q"), label).join(extra, F.col(id_col) == F.col("_xid"), "left")
    copies = F.col("_q") + F.when(F.col("_xid").isNotNull(), 1).otherwise(0)
    parents = with_quota.select(F.col(id_col).alias("_pid"), label,
                                F.explode(F.sequence(F.lit(1), F.greatest(copies, F.lit(1)))).alias("_copy"),
                                copies.alias("_copies")).filter(F.col("_copy") <= F.col("_copies"))
    edges = knn(grow, features, k, id_col=id_col, by=label)
    chosen = pick_neighbors(parents.select("_pid", "_copy"), edges, id_col, seed)
    synth = interpolate_rows(chosen, grow, features, id_col, seed)
    # Numbers for the parents, smaller than their ids: the place in a cell of ids, and the cell.
    cell = F.pmod(F.xxhash64(id_col), F.lit(ID_CELLS))
    place = F.row_number().over(Window.partitionBy(cell).orderBy(id_col)) - 1
    labels = grow.select(F.col(id_col).alias("_pid"), label, (place.cast("long") * ID_CELLS + cell).alias("_number"))
    most = (plan.agg(F.max("_q")).first()[0] or 0) + 1  # copies of one parent
    synthetic_id = -(F.col("_number") * F.lit(most).cast("long") + F.col("_copy"))
    synth = synth.join(labels, "_pid").select(
        F.lit(None).cast("long").alias(id_col), F.lit(True).alias("synthetic"),
        *[F.col(c) for c in features], F.col(label).cast("int"), synthetic_id.alias("_point"))
    originals = df.select(F.col(id_col), F.lit(False).alias("synthetic"),
                          *[F.col(c).cast("double") for c in features], F.col(label).cast("int"),
                          F.col(id_col).alias("_point"))
    out = originals.unionByName(synth)
    return out.withColumnRenamed("_point", point_id) if point_id else out.drop("_point")


def centres_of(points: DataFrame, target: int, seed: int, max_iter: int, features: list[str] = FEATURES) -> DataFrame:
    """Exactly ``target`` rows that stand for ``points``, which are at least as many and have no null feature.

    The centres come from a k-means over the distinct vectors, weighted by how often each occurs. Where it finds fewer than
    ``target``, as with few distinct vectors, each centre is there once and the places left are shared out by weight.
    """
    distinct = points.groupBy(*features).agg(F.count("*").alias("_w")).persist()
    centres = distinct
    if distinct.count() > target:
        vectors = VectorAssembler(inputCols=features, outputCol="_point").transform(distinct)
        fitted = kmeans(target, max_iter, seed).setFeaturesCol("_point").setPredictionCol("_k").setWeightCol("_w").fit(vectors)
        centres = fitted.transform(vectors).groupBy("_k").agg(
            *[(F.sum(F.col(c) * F.col("_w")) / F.sum("_w")).alias(c) for c in features], F.sum("_w").alias("_w")).persist()
    found, total = centres.agg(F.count("*"), F.sum("_w")).first()
    share = F.col("_w") * (target - found)
    shared = centres.withColumn("_n", F.expr(f"_w * {target - found} div {total}")).withColumn("_rest", share % total)
    left = target - found - shared.agg(F.sum("_n")).first()[0]
    # One task ranks the centres, of which there are ``target`` at most.
    rank = F.row_number().over(Window.orderBy(F.col("_rest").desc(), *features))
    copies = F.col("_n") + F.when(rank <= left, 2).otherwise(1)
    return shared.withColumn("_copies", copies).select(*features, F.explode(F.sequence(F.lit(1), "_copies"))).select(*features)


def tomek_links(df: DataFrame, features: list[str] = FEATURES, id_col: str = "row_id",
                label: str = "label") -> DataFrame:
    """Pairs (a, b), a < b, of differently labelled rows that are each other's nearest neighbour.

    Of rows with the same features, all but the lowest two ids have the lowest one as their neighbour, which has the second. So
    only those two can be in a link, and only they are searched.
    """
    same = Window.partitionBy(*[F.col(c).cast("double") for c in features]).orderBy(id_col)
    clean = (_no_null(df, features).select(id_col, *features, label).withColumn("_place", F.row_number().over(same))
             .filter(F.col("_place") <= 2).drop("_place").persist())
    nn = knn(clean, features, 1, id_col=id_col).select(F.col(id_col).alias("_a"), F.col("neighbor_id").alias("_b"))
    # Both sides of the mutual test read the same edges: compute them once.
    nn = nn.persist()
    mutual = nn.join(nn.select(F.col("_a").alias("_b"), F.col("_b").alias("_back")), "_b") \
        .filter(F.col("_back") == F.col("_a")).filter(F.col("_a") < F.col("_b"))
    lab = clean.select(F.col(id_col).alias("_id"), F.col(label).alias("_lab"))
    return (mutual.join(lab.withColumnRenamed("_id", "_a").withColumnRenamed("_lab", "_la"), "_a")
            .join(lab.withColumnRenamed("_id", "_b").withColumnRenamed("_lab", "_lb"), "_b")
            .filter(F.col("_la") != F.col("_lb")).select("_a", "_b"))


def remove_tomek_links(df: DataFrame, features: list[str] = FEATURES, id_col: str = "row_id",
                       label: str = "label") -> DataFrame:
    """Drop both ends of every Tomek link; rows with a null feature pass through."""
    links = tomek_links(df, features, id_col, label)
    ends = links.select(F.col("_a").alias("_end")).unionByName(links.select(F.col("_b").alias("_end")))
    return df.join(ends, F.col(id_col) == F.col("_end"), "left_anti")


def edited_nearest_neighbours(df: DataFrame, k: int = 3, features: list[str] = FEATURES, id_col: str = "row_id",
                              label: str = "label") -> DataFrame:
    """Drop every row whose k nearest neighbours include a majority (>= 2 of 3) of one other label."""
    edges = knn(df, features, k, id_col=id_col)
    lab = df.select(F.col(id_col).alias("neighbor_id"), F.col(label).alias("_nl"))
    own = df.select(F.col(id_col), F.col(label).alias("_ol"))
    votes = (edges.join(lab, "neighbor_id").join(own, id_col).filter(F.col("_nl") != F.col("_ol"))
             .groupBy(id_col, "_nl").agg(F.count("*").alias("_v")))
    need = k // 2 + 1
    outvoted = votes.filter(F.col("_v") >= need).select(id_col).distinct()
    return df.join(outvoted, id_col, "left_anti")
