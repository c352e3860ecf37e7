"""Match IP addresses to CIDR blocks with equi-joins, as Spark runs range joins as nested loops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.functions.measures import total, traffic_aggregates
from natledger.functions.network import (
    ADDRESS_BITS,
    cidr_prefix_length,
    block_prefix,
    ipv4_number,
    network_prefix,
)
from natledger.functions.times import month_of
from natledger.operators.joins import prepare_lookup_table, checkpoint_and_check_size

BLOCK_COLUMNS = ("range_id", "prefix_length", "country", "isp")

# Each block is expanded into cells (subnets) by rounding its prefix length up to one of these, so
# five lookups resolve any address. A block yields at most 8 cells, except for very large blocks,
# which share the 65,536 possible /16 cells.
CELL_LENGTHS = (16, 20, 24, 28, 32)


def parse_cidr_blocks(ranges: DataFrame) -> DataFrame:
    """Keep ranges whose ``cidr`` is a valid IPv4 block, adding ``prefix`` and ``prefix_length``."""
    blocks = ranges.withColumn("prefix_length", cidr_prefix_length("cidr"))
    return blocks.filter("prefix_length IS NOT NULL").withColumn(
        "prefix", block_prefix("cidr")
    )


def with_ip_block(
    rows: DataFrame, ranges: DataFrame, address: str = "dst_ip"
) -> DataFrame:
    """Add the ``BLOCK_COLUMNS`` of each address's longest prefix match, or nulls if unmatched.

    Ties go to the newest block. If the cells are small enough to broadcast, the rows are not
    shuffled. Otherwise each distinct address is looked up once, so frequent addresses don't skew
    the lookup.
    """
    cells, is_small = checkpoint_and_check_size(_expand_blocks_to_cells(ranges))
    lookup_fn = _lookup_by_broadcast if is_small else _lookup_by_shuffle
    blocks = cells.select("cell", F.struct(*BLOCK_COLUMNS).alias("block"))
    return lookup_fn(rows, blocks, address).select(*rows.columns, *BLOCK_COLUMNS)


def traffic_by_country_isp(connections: DataFrame, ranges: DataFrame) -> DataFrame:
    """Aggregate monthly connections, devices and bytes by destination country and ISP."""
    return (
        with_ip_block(connections, ranges)
        .groupBy(month_of("event_time").alias("month_start"), "country", "isp")
        .agg(*traffic_aggregates())
    )


def source_range_audit(hotspots: DataFrame, connections: DataFrame) -> DataFrame:
    """Count each hotspot's connections and source IPs from outside its registered IPv4 block."""
    source_counts = connections.groupBy("hotspot_id", "src_ip").count()
    registry = hotspots.select(
        F.col("id").alias("hotspot_id"),
        "ip_range",
        cidr_prefix_length("ip_range").alias("length"),
        block_prefix("ip_range").alias("prefix"),
    )
    is_in_range = network_prefix(ipv4_number("src_ip"), F.col("length")).eqNullSafe(
        F.col("prefix")
    )
    outside_count = F.when(~is_in_range, F.col("count"))
    has_valid_cidr = F.col("length").isNotNull()
    return (
        registry.join(source_counts, "hotspot_id", "left")
        .groupBy("hotspot_id", "ip_range", "length")
        .agg(
            total("count").alias("total_connections"),
            F.when(has_valid_cidr, total(outside_count)).alias("outside_connections"),
            F.when(has_valid_cidr, F.count(outside_count)).alias("outside_addresses"),
        )
        .drop("length")
    )


def _expand_blocks_to_cells(ranges: DataFrame) -> DataFrame:
    """Expand blocks into cells, keeping the most specific, then newest, block for each cell.

    A cell id is the network prefix with a leading sentinel 1 bit that encodes its length.
    """
    prefix_length = F.col("prefix_length")
    best_block = F.max(F.struct("prefix_length", "range_id", "country", "isp")).alias(
        "winner"
    )
    latest_blocks = (
        parse_cidr_blocks(ranges)
        .groupBy((_power_of_two(prefix_length) + F.col("prefix")).alias("marked"))
        .agg(best_block)
        .select("marked", "winner.*")
    )
    cell_length = F.coalesce(
        *(F.when(prefix_length <= length, length) for length in CELL_LENGTHS)
    )
    cell_count = _power_of_two(cell_length - prefix_length)
    first_cell = F.col("marked") * cell_count
    cells = latest_blocks.withColumn(
        "cell", F.explode(F.sequence(first_cell, first_cell + cell_count - 1))
    )
    return cells.groupBy("cell").agg(best_block).select("cell", "winner.*")


def _enclosing_cells(address_number_col: str) -> list[Column]:
    """Return the ids of the cells that contain an address, most specific first."""
    with_sentinel = F.col(address_number_col) + (1 << ADDRESS_BITS)
    return [
        F.shiftright(with_sentinel, ADDRESS_BITS - length)
        for length in reversed(CELL_LENGTHS)
    ]


def _lookup_by_broadcast(rows: DataFrame, blocks: DataFrame, address: str) -> DataFrame:
    rows = rows.withColumn("address_number", ipv4_number(address))
    block_cols = []
    for level, cell in enumerate(_enclosing_cells("address_number")):
        candidates = F.broadcast(blocks.toDF(f"cell_{level}", f"block_{level}"))
        rows = rows.join(candidates, cell == F.col(f"cell_{level}"), "left")
        block_cols.append(f"block_{level}")
    return rows.withColumn("block", F.coalesce(*block_cols)).select("*", "block.*")


def _lookup_by_shuffle(rows: DataFrame, blocks: DataFrame, address: str) -> DataFrame:
    blocks_by_address = (
        rows.select(address)
        .distinct()
        .withColumn("address_number", ipv4_number(address))
        .select(
            address,
            F.explode(F.array(*_enclosing_cells("address_number"))).alias("cell"),
        )
        .join(blocks.hint("merge"), "cell")
        .groupBy(address)
        .agg(F.max_by("block", "block.prefix_length").alias("block"))
        .select(address, "block.*")
    )
    return rows.join(prepare_lookup_table(blocks_by_address), address, "left")


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent)
