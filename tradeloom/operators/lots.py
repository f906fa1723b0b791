"""First-in-first-out lot matching, open lots and unmatched sells.

Per key (investor and security), events are ordered and each sell takes
shares from the earliest buys still open before it. Shares a sell cannot
cover stay unmatched and never match later buys (no short positions).

The matching is expressed with windows instead of a queue:

1. ``B`` and ``S`` are the running bought and sold quantities.
2. ``U = greatest(0, running max of (S - B))`` is the running uncovered
   quantity and ``E = S - U`` the running matched quantity.
3. On the axis of bought shares, a buy covers ``(B - q, B]`` and a sell
   covers ``(E_prev, E]``; both families of intervals are contiguous.
4. Sorting the start points of all intervals per key and taking, for each
   segment between consecutive points, the latest buy and sell started at
   or before it gives every (buy, sell) overlap in one linear pass. No pair
   of rows is ever joined, so a key with many buys and sells costs a sort,
   not a product.

All windows of a key run where its events were brought together once. Only the
few keys with more events than one task should sort are cut into chunks, which
are summed apart and put together again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tradeloom.functions.parsing import MONEY, WIDE_MONEY, ratio_half_up
from tradeloom.session import bring_together, cut_lineage

KEYS = ["investor_id", "isin"]


# Consecutive events of a key that are summed in one piece; a chunk holds at most about twice as many.
CHUNK_ROWS = 1 << 16


def _running(keys: Sequence[str], order: Sequence[Column | str]):
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


# Groups in which keys are counted before busy ones are looked for one by one.
COUNTED_GROUPS = 1 << 16


def busy_keys(events: DataFrame, keys: Sequence[str], chunk_rows: int) -> tuple[int, list[Row]]:
    """The number of events, and the keys with more than ``chunk_rows`` of them, at most one for every ``chunk_rows`` rows.

    A busy key makes its whole group of keys busy, so keys are counted only in
    busy groups and the counts of all others never leave their task.
    """
    group = F.pmod(F.xxhash64(*keys), F.lit(COUNTED_GROUPS))
    counts = events.groupBy(group.alias("_group")).count()
    total, groups = counts.agg(F.sum("count"), F.collect_list(F.when(F.col("count") > chunk_rows, F.col("_group")))).first()
    if not groups:
        return total or 0, []
    return total, events.where(group.isin(groups)).groupBy(*keys).count().where(F.col("count") > chunk_rows).drop("count").collect()


def with_chunks(events: DataFrame, keys: Sequence[str], order: Sequence[str], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Adds ``_chunk``, which cuts each key's ordered events into pieces of similar size.

    ``order`` is a date, further whole numbers from 0 up, and an id. Events
    are counted per key and date, so what is summed up over a whole key has
    one row per date, however active the key. A date with more than
    ``chunk_rows`` events is cut further, by ranges of its ids.
    """
    date, *middle, last = order
    dates = events.groupBy(*keys, date).agg(F.count("*").alias("_n"), F.min(last).alias("_low"), F.max(last).alias("_high"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy(date))
    crowded = F.col("_n") > chunk_rows
    steps = dates.select(
        *keys, date, F.floor((upto - F.col("_n")) / chunk_rows).alias("_step"), F.when(crowded, F.col("_low")).alias("_low"),
        F.ceil((F.col("_high") - F.col("_low") + 1) / F.ceil(F.col("_n") / chunk_rows)).alias("_width"),
    )
    # The calmer dates of a step come before a crowded one, hence -1.
    within = [F.when(F.col("_low").isNull(), -1).otherwise(F.col(c)).alias(c) for c in middle]
    part = F.coalesce(F.expr(f"({last} - _low) div _width"), F.lit(-1)).alias("_part")
    return events.join(steps, [*keys, date]).select(*events.columns, F.struct("_step", *within, part).alias("_chunk"))


def _sides(events: DataFrame) -> tuple[Column, Column, Column]:
    """Zero, and the bought and the sold quantity of an event."""
    is_buy, zero = F.col("side") == "BUY", F.lit(0).cast(events.schema["qty"].dataType)
    return zero, F.when(is_buy, F.col("qty")).otherwise(zero), F.when(is_buy, zero).otherwise(F.col("qty"))


def fifo_positions(events: DataFrame, keys: Sequence[str], order: Sequence[str], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Running quantities of every event of a key.

    ``events`` has ``side`` (BUY or SELL) and ``qty`` (positive). Adds
    ``bought`` (B), ``matched_before`` and ``matched_after`` (E before and
    after the row) and ``matched_total`` (E after the key's last event). A
    sell matched ``matched_after - matched_before`` shares. Where some keys
    have more than ``chunk_rows`` events, ``_chunk`` tells the pieces into
    which theirs were cut; it is null for all other keys.
    """
    total, busy = busy_keys(events, keys, chunk_rows)
    if not busy:
        return _whole_positions(bring_together(events, total, *keys), keys, order)
    named = F.broadcast(events.sparkSession.createDataFrame(busy, events.select(*keys).schema))
    same = reduce(and_, [events[k].eqNullSafe(named[k]) for k in keys])
    cut = _chunked_positions(events.join(named, same, "left_semi"), keys, order, chunk_rows)
    whole = _whole_positions(bring_together(events.join(named, same, "left_anti"), total, *keys), keys, order)
    return cut.unionByName(whole.withColumn("_chunk", F.lit(None).cast(cut.schema["_chunk"].dataType)))


def _whole_positions(events: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    zero, buy_qty, sell_qty = _sides(events)
    run = _running(keys, order)
    earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    short = F.col("_s") - F.col("bought")
    rows = events.withColumns({"bought": F.sum(buy_qty).over(run), "_s": F.sum(sell_qty).over(run)})
    # Both peaks come from one pass over the key; a pass of its own for what was matched before each event costs as much again.
    rows = rows.withColumns({"_peak": F.max(short).over(run), "_peak_before": F.max(short).over(earlier)})
    before = F.col("_s") - sell_qty - F.greatest(zero, F.col("_peak_before"))
    rows = rows.withColumns({"matched_after": F.col("_s") - F.greatest(zero, F.col("_peak")), "matched_before": before})
    return rows.select(
        *events.columns, "bought", "matched_after", "matched_before", F.max("matched_after").over(Window.partitionBy(*keys)).alias("matched_total"))


def _chunked_positions(events: DataFrame, keys: Sequence[str], order: Sequence[str], chunk_rows: int) -> DataFrame:
    """The same without sorting a whole key in one task.

    Running values are computed in two levels: within chunks of consecutive
    events (a window per key and chunk), then over the per-chunk totals (a
    window over the much smaller chunk table), whose offsets are joined back.
    A key with a third of all events is spread over its chunks instead of
    landing in one task.
    """
    zero, buy_qty, sell_qty = _sides(events)
    chunked = with_chunks(events, keys, order, chunk_rows)
    local = _running([*keys, "_chunk"], order)
    local_order = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    rows = (
        chunked.withColumn("_b", F.sum(buy_qty).over(local))
        .withColumn("_s", F.sum(sell_qty).over(local))
        .withColumn("_m", F.max(F.col("_s") - F.col("_b")).over(local))
        .withColumn("_s_prev", F.lag("_s").over(local_order))
        .withColumn("_m_prev", F.lag("_m").over(local_order))
    )
    chunks = rows.groupBy(*keys, "_chunk").agg(
        F.sum(buy_qty).alias("_bt"), F.sum(sell_qty).alias("_st"), F.max(F.col("_s") - F.col("_b")).alias("_mx")
    )
    across = Window.partitionBy(*keys).orderBy("_chunk")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = (
        chunks.withColumn("_boff", F.coalesce(F.sum("_bt").over(earlier), zero))
        .withColumn("_soff", F.coalesce(F.sum("_st").over(earlier), zero))
        .withColumn("_peak", F.col("_soff") + F.col("_mx") - F.col("_boff"))
        .withColumn("_ubefore", F.greatest(zero, F.coalesce(F.max("_peak").over(earlier), zero)))
        .withColumn("matched_total", F.sum("_st").over(whole) - F.greatest(zero, F.max("_peak").over(whole)))
        .select(*keys, "_chunk", "_boff", "_soff", "_ubefore", "matched_total")
    )
    joined = rows.join(offsets, [*keys, "_chunk"])
    base = F.col("_soff") - F.col("_boff")
    uncovered = F.greatest(F.col("_ubefore"), base + F.col("_m"))
    uncovered_before = F.greatest(F.col("_ubefore"), base + F.col("_m_prev"))
    return joined.select(
        *events.columns,
        "_chunk",
        (F.col("_boff") + F.col("_b")).alias("bought"),
        (F.col("_soff") + F.col("_s") - uncovered).alias("matched_after"),
        F.when(F.col("_s_prev").isNull(), F.col("_soff") - F.col("_ubefore"))
        .otherwise(F.col("_soff") + F.col("_s_prev") - uncovered_before)
        .alias("matched_before"),
        "matched_total",
    )


def _sweep(points: DataFrame, group: Sequence[str], end_col: str, carried: Sequence[str]) -> DataFrame:
    """For start points sorted per group, the segment to the next point and the latest of each carried column.

    No segment goes beyond ``end_col``, which is the same for a whole group or one of the carried columns.
    """
    order = [F.col("pos"), F.col("point_kind")]
    run = _running(group, order)
    ordered = Window.partitionBy(*group).orderBy(*order)
    segments = points.select(
        *group, "pos", *[c for c in [end_col] if c not in carried],
        F.lead("pos").over(ordered).alias("next_pos"),
        *[F.last(c, ignorenulls=True).over(run).alias(c) for c in carried],
    )
    end = F.least(F.coalesce(F.col("next_pos"), F.col(end_col)), F.col(end_col))
    return segments.withColumn("seg_end", end).where(F.col("seg_end") > F.col("pos"))


def fifo_pairs(positions: DataFrame, keys: Sequence[str], buy_fields: Sequence[str], sell_fields: Sequence[str]) -> DataFrame:
    """Every (buy, sell) overlap with its quantity, from ``fifo_positions`` output.

    Returns the key columns, a ``buy`` struct of ``buy_fields``, a ``sell``
    struct of ``sell_fields``, ``quantity`` and ``upto``, where the overlap
    ends on the axis of bought shares.
    """
    if "_chunk" not in positions.columns:
        return _whole_pairs(positions, keys, buy_fields, sell_fields)
    cut = _chunked_pairs(positions.where(F.col("_chunk").isNotNull()), keys, buy_fields, sell_fields)
    return cut.unionByName(_whole_pairs(positions.where(F.col("_chunk").isNull()), keys, buy_fields, sell_fields))


def _matching_sides() -> tuple[Column, Column, Column, Column]:
    """Whether an event is a buy, whether it takes part in matching, and the span of bought shares it covers."""
    is_buy = F.col("side") == "BUY"
    takes_part = is_buy | (F.col("matched_after") > F.col("matched_before"))
    start = F.when(is_buy, F.col("bought") - F.col("qty")).otherwise(F.col("matched_before"))
    return is_buy, takes_part, start, F.when(is_buy, F.col("bought")).otherwise(F.col("matched_after"))


def _whole_pairs(positions: DataFrame, keys: Sequence[str], buy_fields: Sequence[str], sell_fields: Sequence[str]) -> DataFrame:
    """The sweep over all events of a key, which are still where their running quantities were computed."""
    is_buy, takes_part, start, stop = _matching_sides()
    # Sells lie end to end, so the latest one tells where matching stops; the key's total would take another pass.
    points = positions.where(takes_part).select(
        *keys, F.when(~is_buy, stop).alias("sold_upto"), start.alias("pos"), F.when(is_buy, F.lit(0)).otherwise(F.lit(1)).alias("point_kind"),
        F.when(is_buy, F.struct(*buy_fields)).alias("buy"), F.when(~is_buy, F.struct(*sell_fields)).alias("sell"))
    return _overlaps(_sweep(points, keys, "sold_upto", ["buy", "sell", "sold_upto"]), keys)


def _overlaps(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    quantity = (F.col("seg_end") - F.col("pos")).alias("quantity")
    return segments.where(F.col("buy").isNotNull() & F.col("sell").isNotNull()).select(*keys, "buy", "sell", quantity, F.col("seg_end").alias("upto"))


def _chunked_pairs(positions: DataFrame, keys: Sequence[str], buy_fields: Sequence[str], sell_fields: Sequence[str]) -> DataFrame:
    """The sweep in two levels, for keys whose events are cut into chunks.

    It runs first over chunk ranges (the span of bought shares a chunk's buys
    cover and the span of matched shares its sells take) to find which buy
    chunk meets which sell chunk, then over the rows of each meeting pair of
    chunks. Meeting pairs number at most the chunks of both sides, so every
    row takes part in a bounded number of small groups.
    """
    used = [*keys, "_chunk", "side", "qty", "bought", "matched_before", "matched_after", "matched_total", *buy_fields, *sell_fields]
    positions = cut_lineage(positions.select(*dict.fromkeys(used)))
    is_buy, takes_part, start, stop = _matching_sides()
    live = positions.where(takes_part)
    spans = live.groupBy(*keys, "_chunk", "side").agg(
        F.min(start).alias("lo"), F.max(stop).alias("hi"), F.first("matched_total").alias("matched_total")
    )
    chunk_points = spans.select(
        *keys, F.col("lo").alias("pos"), F.when(F.col("side") == "BUY", 0).otherwise(1).alias("point_kind"),
        F.when(F.col("side") == "BUY", F.col("_chunk")).alias("buy_chunk"),
        F.when(F.col("side") == "SELL", F.col("_chunk")).alias("sell_chunk"),
        "matched_total",
    )
    meets = _sweep(chunk_points, keys, "matched_total", ["buy_chunk", "sell_chunk"]).where(
        F.col("buy_chunk").isNotNull() & F.col("sell_chunk").isNotNull()
    ).select(*keys, "buy_chunk", "sell_chunk", F.col("pos").alias("lo"), F.col("seg_end").alias("hi"))
    by_side = meets.select(*keys, F.col("buy_chunk").alias("_chunk"), F.lit("BUY").alias("_side"), "buy_chunk", "sell_chunk", "lo", "hi")
    by_side = by_side.unionByName(
        meets.select(*keys, F.col("sell_chunk").alias("_chunk"), F.lit("SELL").alias("_side"), "buy_chunk", "sell_chunk", "lo", "hi")
    )
    # Joining on (keys, chunk) alone keeps the rows' partitioning from the scan;
    # the side is matched after the join.
    rows = live.join(by_side, [*keys, "_chunk"]).where(
        (F.col("side") == F.col("_side")) & (start < F.col("hi")) & (stop > F.col("lo"))
    )
    group = [*keys, "buy_chunk", "sell_chunk"]
    points = rows.select(
        *group, "hi",
        F.greatest(start, F.col("lo")).alias("pos"),
        F.when(is_buy, F.lit(0)).otherwise(F.lit(1)).alias("point_kind"),
        F.when(is_buy, F.struct(*[F.col(c) for c in buy_fields])).alias("buy"),
        F.when(~is_buy, F.struct(*[F.col(c) for c in sell_fields])).alias("sell"),
    )
    return _overlaps(_sweep(points, group, "hi", ["buy", "sell"]), keys)


def trade_events(accepted: DataFrame) -> DataFrame:
    """Accepted trades as FIFO events with whole-share quantities."""
    return accepted.select(
        "investor_id", "isin", "trade_id", "trade_date", "side", F.col("quantity").alias("qty"), "price"
    )


TRADE_ORDER = ["trade_date", "trade_id"]


def fifo_matches(accepted: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per (buy, sell) pair with matched quantity > 0."""
    positions = fifo_positions(trade_events(accepted), KEYS, TRADE_ORDER, chunk_rows)
    pairs = fifo_pairs(positions, KEYS, ["trade_id", "trade_date", "price"], ["trade_id", "trade_date", "price"])
    return pairs.select(
        F.col("buy.trade_id").alias("buy_trade_id"),
        F.col("sell.trade_id").alias("sell_trade_id"),
        "investor_id",
        "isin",
        F.col("buy.trade_date").alias("buy_date"),
        F.col("sell.trade_date").alias("sell_date"),
        F.col("quantity").cast("bigint").alias("quantity"),
        (F.col("quantity") * F.col("buy.price")).cast(WIDE_MONEY).alias("cost"),
        (F.col("quantity") * F.col("sell.price")).cast(WIDE_MONEY).alias("proceeds"),
    )


def fifo_open_lots(accepted: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Buys still open after all sells, with remaining quantity and cost."""
    positions = fifo_positions(trade_events(accepted), KEYS, TRADE_ORDER, chunk_rows)
    remaining = F.least(F.col("qty"), F.greatest(F.col("bought") - F.col("matched_total"), F.lit(0)))
    return positions.where(F.col("side") == "BUY").select(
        F.col("trade_id").alias("buy_trade_id"), "investor_id", "isin",
        F.col("trade_date").alias("acquired"),
        remaining.cast("bigint").alias("remaining_quantity"),
        (remaining * F.col("price")).cast(WIDE_MONEY).alias("remaining_cost"),
    ).where(F.col("remaining_quantity") > 0)


def unmatched_sells(accepted: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Sells with the quantity FIFO could not cover."""
    positions = fifo_positions(trade_events(accepted), KEYS, TRADE_ORDER, chunk_rows)
    matched = F.col("matched_after") - F.col("matched_before")
    return positions.where(F.col("side") == "SELL").select(
        F.col("trade_id").alias("sell_trade_id"), "investor_id", "isin",
        F.col("trade_date").alias("sell_date"), F.col("qty").alias("quantity"),
        (F.col("qty") - matched).cast("bigint").alias("unmatched_quantity"),
    ).where(F.col("unmatched_quantity") > 0)


# Lots carried from earlier runs enter the queue as buys.

LOT_QTY = "decimal(38,4)"


def carried_events(lots: DataFrame, accepted: DataFrame) -> DataFrame:
    """Opening lots and accepted trades as one event stream per investor and isin.

    Order: by date; on one date lots before trades; lots by lot_id, trades
    by trade_id. Lots keep their original date, quantity and total cost.
    """
    lot_events = lots.select(
        "investor_id", "isin", F.lit("LOT").alias("source"), F.lit(0).alias("source_order"),
        F.col("lot_id").alias("event_id"), F.col("acquired").alias("event_date"), F.lit("BUY").alias("side"),
        F.col("quantity").cast(LOT_QTY).alias("qty"),
        F.col("quantity").cast(LOT_QTY).alias("lot_qty"),
        F.col("total_cost").cast(MONEY).alias("lot_cost"),
        F.lit(None).cast(MONEY).alias("price"),
    )
    trade_rows = accepted.select(
        "investor_id", "isin", F.lit("TRADE").alias("source"), F.lit(1).alias("source_order"),
        F.col("trade_id").alias("event_id"), F.col("trade_date").alias("event_date"), "side",
        F.col("quantity").cast(LOT_QTY).alias("qty"),
        F.col("quantity").cast(LOT_QTY).alias("lot_qty"),
        F.lit(None).cast(MONEY).alias("lot_cost"),
        "price",
    )
    return lot_events.unionByName(trade_rows)


CARRY_ORDER = ["event_date", "source_order", "event_id"]


def _lot_cost(quantity: Column, lot_qty: Column, lot_cost: Column, price: Column) -> Column:
    """Cost of ``quantity`` shares of a lot: pro rata for carried lots, quantity * price for trades."""
    pro_rata = ratio_half_up(lot_cost * quantity, lot_qty, 2, 6)
    return F.when(lot_cost.isNotNull(), pro_rata).otherwise(quantity * price).cast(WIDE_MONEY)


def carry_fifo_matches(lots: DataFrame, accepted: DataFrame) -> DataFrame:
    positions = fifo_positions(carried_events(lots, accepted), KEYS, CARRY_ORDER)
    pairs = fifo_pairs(
        positions, KEYS,
        ["source", "event_id", "event_date", "lot_qty", "lot_cost", "price"],
        ["event_id", "event_date", "price"],
    )
    return pairs.select(
        F.col("buy.source").alias("buy_source"),
        F.col("buy.event_id").alias("buy_id"),
        F.col("sell.event_id").alias("sell_trade_id"),
        "investor_id", "isin",
        F.col("buy.event_date").alias("buy_date"),
        F.col("sell.event_date").alias("sell_date"),
        F.col("quantity").cast("decimal(18,4)").alias("quantity"),
        _lot_cost(F.col("quantity"), F.col("buy.lot_qty"), F.col("buy.lot_cost"), F.col("buy.price")).alias("cost"),
        (F.col("quantity") * F.col("sell.price")).cast(WIDE_MONEY).alias("proceeds"),
    )


def carry_open_lots(lots: DataFrame, accepted: DataFrame, sold_out: bool = False) -> DataFrame:
    """Lots and buys with shares left after the run, costed pro rata from the original lot; ``sold_out`` adds those without any."""
    positions = fifo_positions(carried_events(lots, accepted), KEYS, CARRY_ORDER)
    remaining = F.least(F.col("qty"), F.greatest(F.col("bought") - F.col("matched_total"), F.lit(0)))
    after = positions.where(F.col("side") == "BUY").select(
        F.col("source").alias("lot_source"), F.col("event_id").alias("lot_id"), "investor_id", "isin",
        F.col("event_date").alias("acquired"),
        remaining.cast("decimal(18,4)").alias("quantity"),
        _lot_cost(remaining, F.col("lot_qty"), F.col("lot_cost"), F.col("price")).cast(MONEY).alias("total_cost"),
        F.col("lot_qty").cast("decimal(18,4)").alias("original_quantity"),
        F.coalesce(F.col("lot_cost"), (F.col("lot_qty") * F.col("price"))).cast(MONEY).alias("original_cost"),
    )
    return after if sold_out else after.where(F.col("quantity") > 0)


def merge_holdings(target: DataFrame, run_lots: DataFrame, touched: DataFrame) -> DataFrame:
    """Merge a run's open lots into a holdings table keyed by (lot_source, lot_id).

    ``touched`` lists every key the run considered (all its lots and buys).
    Touched keys take the run's value, or disappear when fully consumed;
    untouched target rows stay; new open buys are inserted. The run's values
    are absolute remaining quantities, not decrements, so merging the same
    run twice gives the same table.
    """
    keys = ["lot_source", "lot_id"]
    untouched = target.join(touched.select(*keys), keys, "left_anti")
    return untouched.unionByName(run_lots.select(*target.columns))
