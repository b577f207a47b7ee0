"""What the passes, search variants and page fetches of a run brought in.

These audits read the outcome of each store and pass (``outcomes.first_hit_per_store``)
and answer where requests were worth sending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

STORE_PASS = ["run_key", "store_idx", "pass_no"]


def searched_passes(pass_outcomes: DataFrame, responses: DataFrame) -> DataFrame:
    """Passes of stores for which at least one response landed."""
    landed = responses.select("run_key", F.col("row_index").alias("store_idx"), "pass_no").distinct()
    return pass_outcomes.join(landed, STORE_PASS, "left_semi")


def store_results_by_pass(searched: DataFrame, latest: DataFrame, listing_counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Status and number of listings of every searched pass, the pass before it, and whether it decided the store."""
    kept = searched.join(runs.select("run_key", "max_passes"), "run_key").where("pass_no <= max_passes")
    hits = kept.where("status = 'success'").select(*STORE_PASS, "response_id").join(listing_counts, "response_id").drop("response_id")
    final = latest.select("run_key", "store_idx", F.col("final_pass").alias("pass_no"), F.lit(True).alias("decided"))
    before = F.lag("status").over(Window.partitionBy("run_key", "store_idx").orderBy("pass_no"))
    return kept.join(hits, STORE_PASS, "left").join(final, STORE_PASS, "left").select(
        *STORE_PASS, "status", F.coalesce("listings", F.lit(0)).cast("bigint").alias("job_count"), before.alias("prev_status"),
        F.coalesce("decided", F.lit(False)).alias("is_final"))


def search_variant_yield(searched: DataFrame) -> DataFrame:
    """Per run and variant rank: how many searches got that far and what they found there.

    A search goes on while variants are empty, so where it stopped and how tells the
    outcome at every rank. Searches are counted by these two before they are spread
    over the ranks.
    """
    stops = searched.where("stop_rank >= 0").groupBy("run_key", "stop_rank", "status").agg(F.count("*").alias("n"))
    ranks = stops.select("*", F.explode(F.sequence(F.lit(0), "stop_rank")).alias("variant_rank"))
    here = F.when(F.col("variant_rank") < F.col("stop_rank"), "no_result").otherwise(F.col("status"))
    kinds = {"success": "hits", "no_result": "empty", "error": "errors", "pending": "pending"}
    totals = ranks.groupBy("run_key", "variant_rank").agg(
        F.sum("n").alias("reached"), *(F.sum(F.when(here == status, F.col("n")).otherwise(0)).alias(name) for status, name in kinds.items()))
    run = Window.partitionBy("run_key")
    all_hits = F.sum("hits").over(run)
    return totals.select(
        "run_key", "variant_rank", "reached", *kinds.values(), (F.col("hits") / F.col("reached")).alias("hit_share"),
        F.when(all_hits > 0, F.sum("hits").over(run.orderBy("variant_rank")) / all_hits).alias("found_share"))


def detail_fetch_savings(requests: DataFrame, responses: DataFrame, pass_outcomes: DataFrame) -> DataFrame:
    """Per run: page fetches for searches past a store's stopping variant, repeated fetches, and the rest.

    Only a hit or an error stops a search. Fetches without a known search are never past the stop.
    """
    stops = pass_outcomes.where(F.col("status").isin("success", "error")).select(*STORE_PASS, "stop_rank")
    late = responses.select("response_id", "run_key", F.col("row_index").alias("store_idx"), "pass_no", "variant_rank").join(
        stops, STORE_PASS).where("variant_rank > stop_rank").select("response_id", F.lit(True).alias("late")).distinct()
    fetches = requests.groupBy("run_key", "url", "response_id").agg(F.count("*").alias("n"))
    # Fetches without a search stay out of the join, where they would all meet in one task.
    known = fetches.where("response_id IS NOT NULL").join(late, "response_id", "left").select("run_key", "url", "n", "late")
    unknown = fetches.where("response_id IS NULL").select("run_key", "url", "n", F.lit(None).cast("boolean").alias("late"))
    per_url = known.union(unknown).groupBy("run_key", "url").agg(
        F.sum("n").alias("fetches"), F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("past_stop"))
    useful = F.col("fetches") - F.col("past_stop")
    runs = per_url.groupBy("run_key").agg(
        F.sum("fetches").alias("fetches"), F.sum("past_stop").alias("past_stop"),
        F.sum(F.greatest(useful - 1, F.lit(0))).alias("repeated"), F.count_if(useful > 0).alias("needed"))
    return runs.select("*", ((F.col("past_stop") + F.col("repeated")) / F.col("fetches")).alias("saved_share"))
