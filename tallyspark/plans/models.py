"""Learned models: medal chances of entries, genres from descriptions, and body-type clusters per sport.

Training and scoring run on Spark ML estimators (logistic regression, naive Bayes) or on iterated
DataFrame aggregates (k-means per sport), so the work is partitioned like any other job. Category
vocabularies (sports, committees, genres) are fixed sets and small; the data itself never reaches the
driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, Imputer, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.medals import MEDALS, medal_of
from tallyspark.functions.text import decimal_or_null, digits_to_int, split_list, unquote
from tallyspark.plans.catalog import current_titles
from tallyspark.session import cut_lineage
from tallyspark.sources.tables import ENTRY_TABLE, read_table

# --- medal probability -----------------------------------------------------------------------------------

NUMERIC_FEATURES = ["age", "height", "weight"]
CATEGORY_FEATURES = ["noc"]


def entry_features(rows: DataFrame) -> DataFrame:
    """Model inputs per entry: numbers (NA and non-numbers missing), missing flags, categories, label."""
    return rows.select(
        "athlete_id", "games", "event", "year",
        digits_to_int("age").cast("double").alias("age"),
        decimal_or_null("height").alias("height"),
        decimal_or_null("weight").alias("weight"),
        unquote("sex").alias("sex"),
        "sport", "noc", "season",
        F.coalesce(medal_of("medal").isin(*MEDALS), F.lit(False)).cast("double").alias("label"),
    ).withColumns({f"{c}_missing": F.col(c).isNull().cast("double") for c in NUMERIC_FEATURES})


def body_norms(train: DataFrame) -> DataFrame:
    """Mean and spread of height and weight per (sport, sex, season) in the training rows (a small table)."""
    return train.groupBy("sport", "sex", "season").agg(
        F.avg("height").alias("mh"), F.stddev("height").alias("sh"), F.avg("weight").alias("mw"), F.stddev("weight").alias("sw")
    )


def with_relative_body(df: DataFrame, norms: DataFrame) -> DataFrame:
    """Height and weight as z-scores within the entry's sport, sex and season (0 when unknown or when the
    group has no spread).

    This is how sport, sex and season enter the model: what counts is the body relative to the event's
    usual competitors, not the category itself.
    """
    joined = df.join(norms, ["sport", "sex", "season"], "left")
    return joined.withColumns(
        {
            "height_rel": F.coalesce(F.try_divide(F.col("height") - F.col("mh"), F.col("sh")), F.lit(0.0)),
            "weight_rel": F.coalesce(F.try_divide(F.col("weight") - F.col("mw"), F.col("sw")), F.lit(0.0)),
        }
    ).drop("mh", "sh", "mw", "sw")


def medal_model_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Median imputation with missing flags, relative body measures, one-hot committee (unseen values
    kept), logistic regression."""
    imputed = [f"{c}_filled" for c in NUMERIC_FEATURES]
    indexed = [f"{c}_idx" for c in CATEGORY_FEATURES]
    encoded = [f"{c}_vec" for c in CATEGORY_FEATURES]
    return Pipeline(
        stages=[
            Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
            StringIndexer(inputCols=CATEGORY_FEATURES, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(
                inputCols=imputed + [f"{c}_missing" for c in NUMERIC_FEATURES] + ["height_rel", "weight_rel"] + encoded,
                outputCol="features",
            ),
            LogisticRegression(maxIter=100, regParam=reg_param, standardization=True),
        ]
    )


def medal_probability_model(spark: SparkSession, source: str, split_year: int = 2008) -> DataFrame:
    """Chance that an entry wins a medal, learned on Games before ``split_year`` and scored on the rest.

    Features come from the entry's sex, age, height, weight, sport, committee and season. Returns one row
    per entry from ``split_year`` on, repeats included: athlete_id, games, event, p_medal.
    """
    features = entry_features(read_table(spark, source, ENTRY_TABLE))
    train = features.filter(F.col("year") < split_year)
    later = features.filter(F.col("year") >= split_year)
    norms = body_norms(train)
    model = medal_model_pipeline().fit(with_relative_body(train, norms))
    scored = model.transform(with_relative_body(later, norms))
    return scored.select("athlete_id", "games", "event", vector_to_array("probability")[1].alias("p_medal"))


# --- genres from descriptions ----------------------------------------------------------------------------


def _held_out(show_id, percent: int):
    return F.pmod(F.xxhash64(show_id), F.lit(100)) < percent


def genre_from_description(
    spark: SparkSession, source: str, top: int = 3, test_percent: int = 20, num_features: int = 1 << 16
) -> DataFrame:
    """Predict a title's genres from its description with multinomial naive Bayes over word counts.

    Current titles are split by a hash of show_id: about ``test_percent`` percent are held out from
    training. Each training title contributes one (words, genre) example per distinct genre. Returns, for
    every current title, the ``top`` most probable genres with their probabilities, the actual genres and
    whether the title was held out. The model holds genres x ``num_features`` numbers and is shipped to
    every task that scores, so the hashed vocabulary is kept moderate (2^16 buckets: about 34 MB for 66
    genres).
    """
    cur = current_titles(spark, source, ["description", "listed_in"])
    titles = cur.select(
        "show_id", "description", F.array_distinct(split_list("listed_in")).alias("actual"), _held_out(F.col("show_id"), test_percent).alias("held_out")
    )
    words = RegexTokenizer(inputCol="description", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    featured = tf.transform(words.transform(titles))
    examples = featured.filter(~F.col("held_out")).select("features", F.explode("actual").alias("genre"))
    indexer = StringIndexer(inputCol="genre", outputCol="label").fit(examples)
    model = NaiveBayes(modelType="multinomial", smoothing=1.0).fit(indexer.transform(examples))
    labels = F.array(*[F.lit(g) for g in indexer.labels])
    scored = model.transform(featured).select("show_id", "actual", "held_out", vector_to_array("probability").alias("p"))
    ranked = scored.select(
        "show_id", "actual", "held_out",
        F.slice(
            F.array_sort(
                F.transform("p", lambda p, i: F.named_struct(F.lit("neg"), -p, F.lit("genre"), F.element_at(labels, i + 1), F.lit("p"), p))
            ),
            1,
            top,
        ).alias("best"),
    )
    return ranked.select(
        "show_id",
        F.transform("best", lambda b: b["genre"]).alias("predicted"),
        F.transform("best", lambda b: b["p"]).alias("probabilities"),
        "actual",
        "held_out",
    )


# --- body types ------------------------------------------------------------------------------------------


def athlete_bodies(rows: DataFrame) -> DataFrame:
    """(sport, athlete_id, height, weight): an athlete's mean height and weight over rows giving both."""
    body = rows.select(
        "sport", "athlete_id", decimal_or_null("height").alias("h"), decimal_or_null("weight").alias("w")
    ).filter(F.col("h").isNotNull() & F.col("w").isNotNull())
    return body.groupBy("sport", "athlete_id").agg(F.avg("h").alias("height"), F.avg("w").alias("weight"))


def kmeans_per_group(points: DataFrame, group: str, k: int = 3, tol: float = 1e-3) -> DataFrame:
    """Lloyd's k-means run separately inside every group, on standardised height and weight.

    All groups iterate together: each round joins the points with the table of centres (groups x k rows,
    a fixed and small domain), assigns the nearest centre and averages per (group, cluster) in one job.
    As in Spark ML's k-means, the centres are brought to the driver between rounds; the points stay
    distributed. Centres start at the 1/6, 1/2 and 5/6 quantiles (for k=3) of both measures. Stops when
    no centre moves by more than ``tol`` standard deviations.
    """
    from pyspark.sql import types as T

    spark = points.sparkSession
    stats = points.groupBy(group).agg(
        F.avg("height").alias("mh"), F.stddev_pop("height").alias("sh"), F.avg("weight").alias("mw"), F.stddev_pop("weight").alias("sw")
    )
    z = points.join(stats, group).select(
        group, "athlete_id", "height", "weight",
        ((F.col("height") - F.col("mh")) / F.when(F.col("sh") > 0, F.col("sh")).otherwise(1.0)).alias("zh"),
        ((F.col("weight") - F.col("mw")) / F.when(F.col("sw") > 0, F.col("sw")).otherwise(1.0)).alias("zw"),
    ).transform(cut_lineage)
    levels = [(2 * i + 1) / (2 * k) for i in range(k)]
    seeds = z.groupBy(group).agg(
        F.percentile_approx("zh", levels, 10000).alias("qh"), F.percentile_approx("zw", levels, 10000).alias("qw")
    ).collect()
    centres = {r[group]: [(h, w) for h, w in zip(r["qh"], r["qw"])] for r in seeds}
    schema = T.StructType(
        [
            T.StructField(group, points.schema[group].dataType),
            T.StructField("c", T.ArrayType(T.StructType([T.StructField("ch", T.DoubleType()), T.StructField("cw", T.DoubleType())]))),
        ]
    )

    def centre_table():
        return spark.createDataFrame([(g, [list(c) for c in cs]) for g, cs in centres.items()], schema)

    def assign(centre_df: DataFrame) -> DataFrame:
        nearest = F.array_min(
            F.transform(
                "c",
                lambda c, i: F.named_struct(
                    F.lit("d"), (F.col("zh") - c["ch"]) * (F.col("zh") - c["ch"]) + (F.col("zw") - c["cw"]) * (F.col("zw") - c["cw"]),
                    F.lit("i"), i,
                ),
            )
        )
        return z.join(F.broadcast(centre_df), group).withColumn("cluster", nearest["i"])

    shift = tol
    while shift >= tol:
        means = assign(centre_table()).groupBy(group, "cluster").agg(F.avg("zh").alias("ch"), F.avg("zw").alias("cw")).collect()
        shift = 0.0
        for r in means:
            old = centres[r[group]][r["cluster"]]
            shift = max(shift, abs(r["ch"] - old[0]) + abs(r["cw"] - old[1]))
            centres[r[group]][r["cluster"]] = (r["ch"], r["cw"])
    assigned = assign(centre_table()).join(stats, group)
    centre = F.element_at(F.col("c"), F.col("cluster") + 1)
    out = assigned.select(
        group, "athlete_id", "height", "weight", "cluster",
        (centre["ch"] * F.when(F.col("sh") > 0, F.col("sh")).otherwise(1.0) + F.col("mh")).alias("center_height"),
        (centre["cw"] * F.when(F.col("sw") > 0, F.col("sw")).otherwise(1.0) + F.col("mw")).alias("center_weight"),
    )
    order = Window.partitionBy(group).orderBy("center_height", "center_weight", "cluster")
    numbering = out.select(group, "cluster", "center_height", "center_weight").distinct().withColumn(
        "body_type", (F.dense_rank().over(order) - 1).cast("int")
    )
    return out.join(numbering.select(group, "cluster", "body_type"), [group, "cluster"]).drop("cluster")


def body_type_clusters(spark: SparkSession, source: str, k: int = 3) -> DataFrame:
    """Athletes clustered by height and weight into ``k`` body types per sport.

    Returns (sport, athlete_id, height, weight, body_type, center_height, center_weight); body types are
    numbered from 0 by the centre's height within the sport.
    """
    bodies = athlete_bodies(read_table(spark, source, ENTRY_TABLE))
    return kmeans_per_group(bodies, "sport", k).select(
        "sport", "athlete_id", "height", "weight", "body_type", "center_height", "center_weight"
    )
