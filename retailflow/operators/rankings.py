"""Share volumes and bounded top-k rankings.

Ticks may be delivered twice as exact copies (same ``seq``), so every volume
first folds records by ``(symbol, seq)``: the exchange for that fold is keyed
by the record, which spreads even the busiest symbol evenly, and the
per-symbol sums that follow are partial aggregates.  Rankings use
``row_number`` filters, which Spark plans as a per-partition group limit
before the exchange, so a ranking never moves more than ``k`` rows per group
and partition.

Equal volumes: the original fixed-size queue keeps one entry per score, so
``ties="first"`` collapses symbols of equal volume to the smallest symbol
(binary order) before ranking; ``ties="keep"`` ranks every symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators.slices import add_slice, quantile_cuts

TRADE = "trade"
WITHDRAW = "withdraw"
# Entries a published ranking holds.
TOP_K = 5


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """One row per tick record (copies share ``seq`` and all values).

    Folding on the whole record keeps the aggregate a hash aggregate and
    spreads the exchange by record, not by symbol.
    """
    return ticks.select("seq", "symbol", "shares", "industry", "action").distinct()


def share_volume(ticks: DataFrame) -> DataFrame:
    """symbol, shares (64-bit sum of trades), industry of the first trade."""
    trades = distinct_ticks(ticks.filter(F.col("action") == TRADE))
    return trades.groupBy("symbol").agg(
        F.sum(F.col("shares").cast("long")).alias("shares"),
        F.min_by("industry", "seq").alias("industry"),
    ).select("symbol", F.coalesce("shares", F.lit(0).cast("long")).alias("shares"), "industry")


def sliced_ticks(ticks: DataFrame, slices: int | None = None) -> DataFrame:
    """Distinct tick records with ``_slice``, exchanged by (symbol, slice).

    Slices hold about equally many ticks in ``seq`` order, so a busy symbol
    spreads over many tasks; copies share a seq, hence a slice, and fold
    without a further exchange.
    """
    narrow = ticks.select("seq", "symbol", "shares", "industry", "action")
    return add_slice(narrow, "seq", quantile_cuts(narrow, "seq", slices), "_slice").repartition("symbol", "_slice").distinct()


def current_volume(ticks: DataFrame, slices: int | None = None) -> DataFrame:
    """Volumes that count now: trades after the symbol's last withdraw.

    A symbol whose last record is a withdraw is absent.  Its industry is that
    of its first record of any action.

    Ticks are exchanged once by ``(symbol, slice of seq)``: copies share a
    seq and so a slice, and are folded in place; each slice finds its last
    withdraw and sums the trades after it without another exchange.  The
    per-slice summaries (at most ``slices`` per symbol) then combine per
    symbol.  A busy symbol is spread over its slices; nothing joins the
    ticks with a per-symbol table.
    """
    recs = sliced_ticks(ticks, slices)
    is_trade = F.col("action") == TRADE
    in_slice = Window.partitionBy("symbol", "_slice")
    recs = recs.withColumn("_w", F.max(F.when(F.col("action") == WITHDRAW, F.col("seq"))).over(in_slice))
    shares = F.col("shares").cast("long")
    per_slice = recs.groupBy("symbol", "_slice").agg(
        F.max("_w").alias("_w"),
        F.sum(F.when(is_trade, shares)).alias("_total"),
        F.sum(F.when(is_trade & (F.col("_w").isNull() | (F.col("seq") > F.col("_w"))), shares)).alias("_after"),
        F.min_by("industry", "seq").alias("_industry"),
        F.min("seq").alias("_first"),
        F.max_by("action", "seq").alias("_last_action"),
        F.max("seq").alias("_last"),
    )
    per_symbol = Window.partitionBy("symbol")
    last_withdraw_slice = F.max(F.when(F.col("_w").isNotNull(), F.col("_slice"))).over(per_symbol)
    counted = per_slice.withColumn("_lw", last_withdraw_slice).withColumn(
        "_counts",
        F.when(F.col("_lw").isNull() | (F.col("_slice") > F.col("_lw")), F.col("_total"))
        .when(F.col("_slice") == F.col("_lw"), F.col("_after")),
    )
    volumes = counted.groupBy("symbol").agg(
        F.sum("_counts").alias("shares"),
        F.min_by("_industry", "_first").alias("industry"),
        F.max_by("_last_action", "_last").alias("_last_action"),
    )
    return volumes.filter(F.col("_last_action") != WITHDRAW).select(
        "symbol", F.coalesce("shares", F.lit(0).cast("long")).alias("shares"), "industry"
    )


def collapse_ties(volumes: DataFrame, group: list[str]) -> DataFrame:
    """Keep, per group and volume, only the smallest symbol."""
    others = [c for c in volumes.columns if c not in (*group, "shares", "symbol")]
    kept = volumes.groupBy(*group, "shares").agg(
        F.min_by(F.struct("symbol", *others), "symbol").alias("_kept")
    )
    return kept.select(*group, "shares", "_kept.symbol", *[f"_kept.{c}" for c in others])


def top_k(
    volumes: DataFrame,
    group: list[str] | None = None,
    k: int = TOP_K,
    ties: str = "first",
) -> DataFrame:
    """rank (1..k, no gaps) by shares descending, then symbol ascending."""
    group = list(group or [])
    if ties not in ("first", "keep"):
        raise ValueError("ties must be 'first' or 'keep'")
    if ties == "first":
        volumes = collapse_ties(volumes, group)
    order = [F.col("shares").desc(), F.col("symbol").asc()]
    if group:
        w = Window.partitionBy(*group).orderBy(*order)
        ranked = volumes.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    else:
        top = volumes.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def leaderboard(volumes: DataFrame, k: int = TOP_K, ties: str = "first") -> DataFrame:
    """industry, rank, symbol, shares: the top k per industry."""
    return top_k(volumes, ["industry"], k, ties).select("industry", "rank", "symbol", "shares")


def snapshot_json(ranked: DataFrame, group: str = "industry") -> DataFrame:
    """One row per group: ``ranking`` as a JSON array of JSON strings.

    Each string is the JSON object {symbol, shares, industry} of one ranked
    entry (null fields left out), in rank order.  A group holds at most k
    rows, so gathering them is bounded.
    """
    entry = F.to_json(F.struct("symbol", "shares", "industry"))
    return ranked.groupBy(group).agg(
        F.to_json(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("rank"), entry.alias("e")))),
                lambda x: x["e"],
            )
        ).alias("ranking")
    )


def daily_volumes(ticks: DataFrame) -> DataFrame:
    """symbol, day, shares (all trades up to the end of that UTC day), industry of the first trade.

    A symbol has a row for every day from its first trade to the last of the
    whole table.  Ticks are summed by symbol and day first; only those sums, at
    most one per day, are put in order.
    """
    trades = ticks.where(F.col("action") == TRADE).select("seq", "symbol", "shares", "industry", F.to_date("traded_at").alias("day"))
    last = F.lit(trades.agg(F.max("day")).first()[0]).cast("date")
    sums = trades.distinct().groupBy("symbol", "day").agg(
        F.sum(F.col("shares").cast("long")).alias("sum"), F.min_by("industry", "seq").alias("industry"), F.min("seq").alias("seq")
    )
    of_symbol = Window.partitionBy("symbol")
    by_day = of_symbol.orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last)
    totals = sums.select(
        "symbol", "day", until.alias("until"), F.coalesce(F.sum("sum").over(by_day), F.lit(0)).alias("shares"), F.min_by("industry", "seq").over(of_symbol).alias("industry")
    )
    return totals.select("symbol", F.explode(F.sequence("day", "until")).alias("day"), "shares", "industry")


def daily_leaderboards(ticks: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each industry's top k at the end of every day, with the symbol's rank of the day before."""
    ranked = top_k(daily_volumes(ticks), ["industry", "day"], k, "first")
    before = Window.partitionBy("symbol").orderBy("day")
    previous = F.when(F.lag("day").over(before) == F.date_sub("day", 1), F.lag("rank").over(before))
    return ranked.select("industry", "day", "rank", "symbol", "shares", previous.alias("previousRank"))


def import_snapshots(snapshots: DataFrame, k: int = TOP_K) -> DataFrame:
    """Re-rank exported snapshots and keep the k best entries of each.

    Each element must be a JSON string holding a JSON object; anything else
    is skipped.  Only the first entry (in array order) per distinct shares
    value counts.  Shares are 64-bit.  Works within each row with higher-order functions: no
    shuffle, no exploding of the whole array.
    """
    # Parsed as the elements of an array, so that text behind a value is seen:
    # the parser ignores it, a second element or a broken array it does not.
    def only(text: str) -> str:
        return f"get(get(filter(array(try_variant_get(try_parse_json(concat('[', {text}, ']')), '$', 'array<variant>')), a -> size(a) = 1), 0), 0)"

    entries = f"""
      transform(
        coalesce(try_variant_get({only("ranking")}, '$', 'array<variant>'), array()),
        (e, i) -> named_struct(
          'pos', i,
          'obj', CASE WHEN schema_of_variant(e) = 'STRING'
                      THEN {only("variant_get(e, '$', 'string')")} END))
    """
    fields = """
      transform(
        filter(_entries, x -> x.obj IS NOT NULL AND schema_of_variant(x.obj) LIKE 'OBJECT%'),
        x -> named_struct(
          'pos', x.pos,
          'symbol', try_variant_get(x.obj, '$.symbol', 'string'),
          'industry', try_variant_get(x.obj, '$.industry', 'string'),
          'has_shares', NOT (variant_get(x.obj, '$.shares') IS NULL
                             OR is_variant_null(variant_get(x.obj, '$.shares'))),
          'shares_num', CASE WHEN schema_of_variant(variant_get(x.obj, '$.shares')) <> 'BOOLEAN'
                             THEN try_variant_get(x.obj, '$.shares', 'double') END,
          'shares', try_variant_get(x.obj, '$.shares', 'bigint')))
    """
    valid = """
      transform(
        filter(_fields, x -> NOT x.has_shares OR (
            x.shares_num IS NOT NULL AND NOT isnan(x.shares_num)
            AND x.shares_num = floor(x.shares_num)
            AND x.shares IS NOT NULL)),
        x -> named_struct('pos', x.pos, 'symbol', x.symbol, 'industry', x.industry,
                          'shares', CASE WHEN x.has_shares THEN x.shares ELSE 0L END))
    """
    ordered = """
      array_sort(_valid, (a, b) ->
        CASE WHEN a.shares > b.shares THEN -1 WHEN a.shares < b.shares THEN 1
             WHEN a.pos < b.pos THEN -1 WHEN a.pos > b.pos THEN 1 ELSE 0 END)
    """
    firsts = f"""
      slice(filter(_ordered, (x, i) -> i = 0 OR _ordered[i - 1].shares <> x.shares), 1, {int(k)})
    """
    staged = (
        snapshots.select("snapshot_id", "ranking")
        .withColumn("_entries", F.expr(entries))
        .withColumn("_fields", F.expr(fields))
        .withColumn("_valid", F.expr(valid))
        .withColumn("_ordered", F.expr(ordered))
        .select("snapshot_id", F.expr(firsts).alias("_top"))
    )
    return staged.select("snapshot_id", F.posexplode("_top").alias("_p", "_e")).select(
        "snapshot_id",
        (F.col("_p") + 1).cast("int").alias("rank"),
        F.col("_e.symbol").alias("symbol"),
        F.col("_e.shares").alias("shares"),
        F.col("_e.industry").alias("industry"),
    )
