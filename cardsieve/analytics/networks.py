"""Graph analytics on accounts linked by shared terminals."""

from __future__ import annotations

from datetime import timedelta
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct

from cardsieve.analytics.activity import get_first_sequence_hits
from cardsieve.concurrency import run_concurrently
from cardsieve.functions.times import MICROSECOND, day_of, is_within_interval
from cardsieve.operators.account_order import OPERATION_ORDER
from cardsieve.operators.facts import Facts
from cardsieve.operators.graph import connected_components
from cardsieve.operators.joins import join_summary
from cardsieve.operators.keyed import union_all
from cardsieve.operators.linking import (
    BankTables,
    get_card_accounts,
    dated,
    with_accounts,
)
from cardsieve.scratch import materialize

NODE_COLUMNS = ("node_type", "node_id", "degree")


def propagate_risk(
    bank: BankTables, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run personalised PageRank over accounts and terminals, seeded by accounts with sequence hits.

    In each iteration a node distributes `damping` of its score equally among its neighbours, and
    each seed receives a restart mass of 1 - `damping`, so scores always sum to the number of seeds.

    The scores are computed as a weighted sum of the mass distributions after each step of a random
    walk from the seeds. The graph is bipartite, so each step traverses the edges in one direction
    only. Edges are shuffled at most once per direction, regardless of the number of iterations.
    """
    transactions = with_accounts(
        dated(bank.transactions).where("terminal IS NOT NULL"), bank.cards
    )
    account_terminals, seeds = run_concurrently(
        bank.transactions.sparkSession,
        lambda: materialize(transactions.rows.select("account", "terminal").distinct()),
        lambda: get_first_sequence_hits(bank),
    )

    def aggregate_mass(messages: DataFrame, node_type: str, mass: Column) -> DataFrame:
        return materialize(
            messages.groupBy(node_type).agg(
                count("*").alias("degree"), mass.alias("mass")
            )
        )

    node_types = list(islice(cycle(("account", "terminal")), iterations + 1))
    initial_mass = expr("double(count(first_hit_dt) > 0)")
    edges = Facts(account_terminals)
    distributions = [
        aggregate_mass(
            edges.join(seeds, "account", "left", spread_by="terminal").rows,
            "account",
            initial_mass,
        )
    ]
    with edges.laid_out("account", "terminal") as to_terminals, edges.laid_out(
        "terminal", "account"
    ) as to_accounts:
        for join_edges, target_type in zip(
            cycle((to_terminals, to_accounts)), node_types[1:]
        ):
            distributions.append(
                aggregate_mass(
                    join_edges(distributions[-1]),
                    target_type,
                    expr("sum(mass / degree)"),
                )
            )

    weights = [(1 - damping) * damping**step for step in range(iterations)] + [
        damping**iterations
    ]
    contributions = union_all(
        distribution.select(
            lit(node_type), node_type, "degree", weight * col("mass")
        ).toDF(*NODE_COLUMNS, "share")
        for distribution, node_type, weight in zip(distributions, node_types, weights)
    )
    return contributions.groupBy(*NODE_COLUMNS).agg(F.sum("share").alias("score"))


def find_fraud_rings(
    bank: BankTables,
    max_gap: timedelta = timedelta(minutes=30),
    min_co_visits: int = 2,
    least_share: float = 0.01,
) -> DataFrame:
    """Find rings of accounts with sequence hits, returning one row per member.

    A co-visit occurs when two such accounts use a terminal at most `max_gap` apart, regardless of
    intervening transactions. It counts once per terminal and day. Colluding accounts co-visit
    repeatedly, whereas unrelated accounts at a busy terminal rarely do so twice.

    Two accounts are linked if their co-visit count reaches both `min_co_visits` and `least_share`
    of each account's transactions, which excludes cards that overlap through high volume alone.
    Rings are the connected components of these links, identified by their minimum account number.
    """
    cards = get_card_accounts(bank.cards).join(
        get_first_sequence_hits(bank), "account", "left_semi"
    )
    transactions = (
        dated(bank.transactions).where("terminal IS NOT NULL").join(cards, "card_num")
    )
    visits = materialize(
        transactions.rows.select("terminal", *OPERATION_ORDER, "account").distinct()
    )
    pairs = (
        _find_co_visits(visits, max_gap)
        .selectExpr(
            "terminal",
            "trans_date",
            "stack(2, account, other, other, account) AS (a, b)",
        )
        .groupBy("a", "b")
        .agg(
            count_distinct("terminal", day_of("trans_date")).alias("meetings"),
            F.min("trans_date").alias("first_meeting_dt"),
            F.max("trans_date").alias("last_meeting_dt"),
        )
        .where(col("meetings") >= min_co_visits)
    )
    thresholds = visits.groupBy("account").agg(
        (count("*") * least_share).alias("needed")
    )
    for endpoint in ("a", "b"):
        pairs = join_summary(
            pairs,
            thresholds,
            expr(f"{endpoint} = account AND meetings >= needed"),
            "left_semi",
        )
    edges = materialize(pairs)

    members = connected_components(edges).toDF("account", "ring_id")
    ring_sizes = members.groupBy("ring_id").agg(count("*").alias("ring_size"))
    account_stats = edges.groupBy(col("a").alias("account")).agg(
        count("*").alias("partners"),
        F.sum("meetings").alias("meetings"),
        F.min("first_meeting_dt").alias("first_meeting_dt"),
        F.max("last_meeting_dt").alias("last_meeting_dt"),
    )
    return join_summary(members, ring_sizes, "ring_id").join(account_stats, "account")


def _find_co_visits(visits: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pair each visit with every `other` account that used the terminal at most `max_gap` earlier.

    Visits are grouped into time buckets of length `max_gap` and compared only with each account's
    first or last visit in a bucket. Skewed buckets are salted so that each task performs about
    `slice_rows` comparisons.
    """
    micros_sql = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01 00:00:00', trans_date)"
    )
    bucket = expr(f"{micros_sql} div {max(max_gap // MICROSECOND, 1)} AS slot")
    bucketed = Facts(visits.withColumn("spot", struct("terminal", bucket)))
    visit_bounds = (
        bucketed.rows.groupBy("spot", col("account").alias("other"))
        .agg(F.min("trans_date").alias("first"), F.max("trans_date").alias("last"))
        .withColumn("next_spot", col("spot").withField("slot", col("spot.slot") + 1))
        .selectExpr("other", "stack(2, spot, first, next_spot, last) AS (spot, seen)")
    )
    num_salts = expr(
        f"least(count, ceil(count * count / {bucketed.scale.slice_rows})) AS ways"
    )
    skewed_buckets = materialize(
        bucketed.rows.groupBy("spot")
        .count()
        .select("spot", num_salts)
        .where("ways > 1")
    )
    salted = bucketed.join(skewed_buckets, "spot", "left", stored=True).rows.selectExpr(
        *visits.columns, "spot", "pmod(hash(trans_id), nvl(ways, 1)) AS salt"
    )
    replicated = join_summary(visit_bounds, skewed_buckets, "spot", "left").selectExpr(
        *visit_bounds.columns, "explode(sequence(0, nvl(ways, 1) - 1)) AS salt"
    )
    is_co_visit = expr("account != other AND seen <= trans_date") & is_within_interval(
        "seen", "trans_date", max_gap
    )
    return salted.join(replicated, ["spot", "salt"]).where(is_co_visit)
