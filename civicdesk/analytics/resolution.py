"""Resolution performance by commune: rankings, open request ageing and samples for on-site audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    datediff,
    desc,
    expr,
    greatest,
    least,
    lit,
    md5,
    rank,
    row_number,
)

from civicdesk.functions.dates import utc_date
from civicdesk.functions.rates import percentage
from civicdesk.functions.status import is_closed, is_open
from civicdesk.operators.clean import (
    clean_requests,
    get_latest_requests,
    require_fields,
)
from civicdesk.sources.scratch import materialize


def commune_resolution_ranking(clean_df: DataFrame, min_count: int = 10) -> DataFrame:
    """Rank communes with more than ``min_count`` requests by resolution rate within each year.

    ``expected_rate`` is the rate a commune would have if it matched each service's overall resolution rate.
    It controls for service mix, so a commune with easy-to-resolve services is not mistaken for a high performer.
    """
    counts = materialize(
        require_fields(clean_df, ["commune"])
        .groupBy("annee", "commune", "type_service")
        .agg(count("*").alias("n"), count_if(is_closed()).alias("n_closed"))
    )
    rate = percentage(F.sum("n_closed"), F.sum("n"))
    service_rates = counts.groupBy("annee", "type_service").agg(
        rate.alias("service_rate")
    )
    # The windows process at most one row per commune and year; min_count filters out the many rare misspellings.
    previous_year_window = (
        Window.partitionBy("commune").orderBy("annee").rangeBetween(-1, -1)
    )
    return (
        counts.join(service_rates, ["annee", "type_service"])
        .groupBy("annee", "commune")
        .agg(
            F.sum("n").alias("n_requests"),
            rate.alias("taux_resolution"),
            expr("sum(n * service_rate) / sum(n) as expected_rate"),
        )
        .filter(col("n_requests") > min_count)
        .withColumn(
            "rank_no",
            rank().over(Window.partitionBy("annee").orderBy(desc("taux_resolution"))),
        )
        .withColumn(
            "previous_rate", F.max("taux_resolution").over(previous_year_window)
        )
    )


def open_request_ageing(raw_df: DataFrame) -> DataFrame:
    """Count requests whose latest version is open, by commune and age bucket as of the latest ingestion date."""
    as_of_date = raw_df.agg(utc_date(F.max("date_ingestion"))).scalar()
    return (
        get_latest_requests(clean_requests(raw_df))
        .filter(is_open())
        .select(
            "commune",
            greatest(datediff(as_of_date, utc_date("date_demande")), lit(0)).alias(
                "age"
            ),
        )
        .groupBy("commune")
        .agg(
            expr("count(*) as n_open"),
            expr("count_if(age <= 7) as n_0_7"),
            expr("count_if(age between 8 and 30) as n_8_30"),
            expr("count_if(age between 31 and 90) as n_31_90"),
            expr("count_if(age > 90) as n_over_90"),
            expr("max(age) as max_age_days"),
        )
    )


def audit_sample(
    clean_df: DataFrame, per_commune: int = 20, salt: str = "audit:"
) -> DataFrame:
    """Draw a deterministic sample of closed requests, stratified by commune and weighted to each stratum's size.

    Ids are selected in salted hash order; change the salt to get a different sample. Spark limits
    each partition to ``per_commune`` rows per commune before the ranking shuffle.
    """
    population = materialize(
        require_fields(clean_df, ["commune"])
        .filter(is_closed())
        .select("commune", "id")
        .distinct()
    )
    stratum_sizes = population.groupBy("commune").agg(count("*").alias("n_population"))
    sample_window = Window.partitionBy("commune").orderBy(
        md5(concat(lit(salt), "id")), "id"
    )
    return (
        population.withColumn("draw_no", row_number().over(sample_window))
        .filter(col("draw_no") <= per_commune)
        .join(stratum_sizes, "commune")
        .withColumn(
            "weight", col("n_population") / least("n_population", lit(per_commune))
        )
    )
