"""Analyses of how accident factors are associated with severe outcomes and with each other.

Each job first aggregates its input to counts per combination of codes. Statistics and iterative
model fitting then run on these counts rather than on person-level rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, explode, expr, greatest, least

from roadtoll.columns import CODED_COLUMNS
from roadtoll.feeds import CHARACTERISTICS, PERSONS
from roadtoll.functions.codes import is_killed
from roadtoll.functions.measures import sum_counts_where, total
from roadtoll.model.clustering import cluster_codes
from roadtoll.model.logistic import fit_logistic
from roadtoll.model.rows import count_model_rows, read_model_rows
from roadtoll.operators.counting import aggregate_by_factor, count_by
from roadtoll.sources.lines import Source
from roadtoll.sources.tables import read_table, read_tables
from roadtoll.storage import stash

ODDS_FACTORS = (
    "victim",
    "safety_equipment_1",
    "vehicle_type",
    "light",
    "agglomeration",
    "collision_type",
    "road_category",
)
ODDS_PENALTY = 0.0005

CLUSTER_FEATURES = (
    "light",
    "agglomeration",
    "intersection",
    "atmospheric_condition",
    "collision_type",
)
NUM_CLUSTERS = 8

ITEMSET_FACTORS = (
    "agglomeration",
    "atmospheric_condition",
    "collision_type",
    "gender",
    "light",
    "road_category",
    "safety_equipment_1",
    "surface_condition",
    "vehicle_type",
    "victim",
)
# An itemset is frequent if its support among fatalities is at least 1 / MIN_SUPPORT_DENOMINATOR.
MIN_SUPPORT_DENOMINATOR = 20
# Sentinel for a factor that is not in an itemset. Safe because model rows have no negative codes.
_WILDCARD_CODE = -1
_FACTORS_PER_SHUFFLE = 4


def factor_association(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each coded column and injury.

    A V close to that of ``max_severity`` suggests target leakage.
    """
    model_df = read_model_rows(spark, source)
    contingency = aggregate_by_factor(
        model_df, CODED_COLUMNS, count("*").alias("n"), also_by=["injury"]
    )
    contingency = contingency.withColumns(
        {
            "n_code": total("n", ["factor", "code"]),
            "n_class": total("n", ["factor", "injury"]),
            "n_all": total("n", ["factor"]),
        }
    ).withColumn("expected", expr("n_code / n_all * n_class"))
    # Empty cells have no row, but each contributes its expected count to chi-square. Derive their
    # contribution from the code's non-empty cells.
    code_stats = contingency.groupBy("factor", "code", "n_code", "n_all").agg(
        expr(
            "sum(pow(n - expected, 2) / expected) + n_code / n_all * (n_all - sum(n_class)) AS part"
        ),
        expr("bit_or(shiftleft(1, injury)) AS classes"),
    )
    return (
        code_stats.groupBy("factor", "n_all")
        .agg(
            count("*").alias("n_codes"),
            expr("bit_count(bit_or(classes)) AS n_classes"),
            F.sum("part").alias("statistic"),
        )
        .withColumn("m", least("n_codes", "n_classes") - 1)
        .selectExpr(
            "factor",
            "n_codes",
            "if(m = 0, 0D, statistic) AS chi_square",
            "(n_codes - 1) * (n_classes - 1) AS dof",
            "sqrt(try_divide(statistic, n_all * m)) AS cramers_v",
        )
    )


def fatality_logistic_odds(
    spark: SparkSession, source: Source, penalty: float = ODDS_PENALTY
) -> DataFrame:
    """Estimate the fatality odds ratio for each code of the factors in ``ODDS_FACTORS``.

    All ratios come from one ridge logistic regression, so each is adjusted for the other codes.
    """
    counts = _count_fatalities(spark, source, ODDS_FACTORS).withColumnRenamed(
        "killed", "events"
    )
    return fit_logistic(counts, ODDS_FACTORS, penalty).select(
        "factor", "code", "n", exp("coefficient").alias("odds_ratio")
    )


def accident_type_clusters(
    spark: SparkSession, source: Source, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster accidents by lighting, area, intersection, weather and collision type."""
    feature_counts = count_by(
        read_table(spark, source, CHARACTERISTICS), CLUSTER_FEATURES
    )
    return cluster_codes(
        stash(feature_counts, "situations"), CLUSTER_FEATURES, clusters
    )


def fatal_factor_sets(
    spark: SparkSession, source: Source, common_one_in: int = MIN_SUPPORT_DENOMINATOR
) -> DataFrame:
    """Mine all frequent itemsets of factor codes among fatalities and compute their lift.

    An infrequent code can't be part of a frequent itemset, so it is first replaced with the
    wildcard. Each factor is then exploded into its code and the wildcard. Aggregating after every
    few factors lets an itemset be counted from the partial sums of more specific itemsets rather
    than from all their rows.
    """
    counts = _count_fatalities(spark, source, ITEMSET_FACTORS)
    sum_exprs = (F.sum("killed").alias("killed"), F.sum("n").alias("n"))
    total_killed, total_rows = counts.agg(*sum_exprs).fillna(0).first()
    is_frequent = (col("killed") > 0) & (col("killed") * common_one_in >= total_killed)
    # Safe to collect: each factor has at most ``common_one_in`` frequent codes.
    frequent_items = (
        aggregate_by_factor(counts, ITEMSET_FACTORS, *sum_exprs)
        .where(is_frequent)
        .collect()
    )

    def mask_infrequent_codes(factor: str) -> str:
        codes = [
            _WILDCARD_CODE,
            *(item.code for item in frequent_items if item.factor == factor),
        ]
        return f"if({factor} IN ({', '.join(map(str, codes))}), {factor}, {_WILDCARD_CODE}) AS {factor}"

    itemsets = counts.selectExpr(
        *map(mask_infrequent_codes, ITEMSET_FACTORS), "killed", "n"
    )
    for n_expanded, factor in enumerate(ITEMSET_FACTORS, start=1):
        expansion_sql = f"if({factor} = {_WILDCARD_CODE}, array({_WILDCARD_CODE}), array({factor}, {_WILDCARD_CODE}))"
        itemsets = itemsets.withColumn(factor, explode(expr(expansion_sql)))
        if n_expanded % _FACTORS_PER_SHUFFLE == 0 or n_expanded == len(ITEMSET_FACTORS):
            itemsets = itemsets.groupBy(*ITEMSET_FACTORS).agg(*sum_exprs)

    labels_sql = ", ".join(
        f"concat('{factor}=', nullif({factor}, {_WILDCARD_CODE}))"
        for factor in ITEMSET_FACTORS
    )
    return (
        itemsets.where(is_frequent & (greatest(*ITEMSET_FACTORS) != _WILDCARD_CODE))
        .withColumn("items", expr(f"array_compact(array({labels_sql}))"))
        .selectExpr(
            "array_join(items, ',') AS factor_set",
            "size(items) AS set_size",
            "killed",
            "n",
            f"try_divide(killed / n * {total_rows}, {total_killed}) AS lift",
        )
    )


def _count_fatalities(
    spark: SparkSession, source: Source, factors: tuple[str, ...]
) -> DataFrame:
    """Materialize counts of model rows (``n``) and fatalities (``killed``) per code combination."""
    tables = read_tables(spark, source).with_columns(PERSONS, died=is_killed())
    counts = (
        count_model_rows(tables, [*factors, "died"])
        .groupBy(*factors)
        .agg(F.sum("n").alias("n"), sum_counts_where(col("died")).alias("killed"))
    )
    return stash(counts, "death_counts")
