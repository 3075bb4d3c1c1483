"""Booked capacity and ticket ids, kept across micro-batches as keyed state in Spark's state store.

A *claim* records the paid and held amounts on a closed range of ids within a resource (topic, owner, room):
seats or kilograms on the calls of a route, or ticket ids. The stored bookings seed a claim log, and each batch
appends its sales. The stream reads this log as a second source, so every claim enters the state once. A batch
then queries the state with its requested ranges and gets back only the overlapping claims.

The state is used only for lookups; booking decisions are made outside it. Requests in a batch can therefore still
be linked across keys, as ticket ids require, and those for a busy ship can still be processed in many tasks.

State is split into shards (the `shelf` column). Each claim is hashed to one shard by its resource and a salt
(the `lane` column) derived from the id block in which it starts, so a hot resource with a third of all bookings
is spread over many shards. Claims with identical ranges are summed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quayline.operators.relational import aggregate_by, union_all
from quayline.operators.scratch import materialize_with_metrics
from quayline.operators.tasks import runs_on_executors
from quayline.sinks.standing import STEP, Changes, Content, StandingTables

# The shard count is fixed when a stream first starts, based on the initial number of claims.
CLAIMS_PER_SHELF, FEWEST_SHELVES = 2000, 256

# A resource's blocks are assigned round-robin to this many salts, which caps the lookup fan-out of a mistyped route.
LANES = 256
BLOCK_BITS = 12

_LOG, _PROGRESS = "claims", "claims_kept"
_ROUTE, _TICKET_ID, _RECEIPT = range(3)
_RANGE_COLUMNS = ("topic", "owner", "room", "low", "high")
_CLAIM_COLUMNS = (*_RANGE_COLUMNS, "paid", "held")
_CLAIM_SCHEMA = ", ".join(f"{name} bigint" for name in _CLAIM_COLUMNS)


def route_claims(routes: DataFrame) -> DataFrame:
    """Encode rows with shipid, cabinid, fromport, toport, paid and held as claims."""
    valid_routes = routes.where(
        "fromport < toport AND shipid IS NOT NULL AND cabinid IS NOT NULL"
    )
    return _to_claims(
        valid_routes,
        _ROUTE,
        "shipid",
        "cabinid",
        "fromport",
        "toport - 1",
        "paid",
        "held",
    )


def ticket_id_claims(tickets: DataFrame) -> DataFrame:
    """Encode ticket ids as one claim per range of 64 ids, with `paid` holding a bitmap of the ids in use.

    No id is sold twice, so summing these bitmaps is equivalent to a bitwise OR.
    """
    tickets_with_id = tickets.where("ticketid IS NOT NULL")
    bitmaps = aggregate_by(
        tickets_with_id,
        ["ticketid & -64 AS first"],
        bits="bit_or(shiftleft(1L, int(ticketid & 63)))",
    )
    return _to_claims(
        bitmaps,
        _TICKET_ID,
        f"shiftright(first, {BLOCK_BITS})",
        0,
        "first",
        "first + 63",
        "bits",
        0,
    )


def requested_ticket_id_claims(requests: DataFrame) -> DataFrame:
    """Encode the requested ticket ids as claims. Each block of ids is a separate resource."""
    block_sql = f"shiftright(ticketid, {BLOCK_BITS})"
    return _to_claims(
        requests.where("ticketid IS NOT NULL"),
        _TICKET_ID,
        block_sql,
        0,
        "ticketid",
        "ticketid",
        0,
        0,
    )


def decode_route_claims(claims: DataFrame) -> DataFrame:
    """Decode the claims produced by `route_claims` back into routes."""
    columns = (
        "owner AS shipid",
        "int(room) AS cabinid",
        "low AS fromport",
        "high + 1 AS toport",
        "paid",
        "held",
    )
    return claims.where(f"topic = {_ROUTE}").selectExpr(*columns)


def decode_ticket_id_claims(claims: DataFrame) -> DataFrame:
    """Decode the claims produced by `ticket_id_claims`. Saved state may also hold single-id claims with no bitmap."""
    candidate_ids = claims.where(f"topic = {_TICKET_ID}").selectExpr(
        "*", "explode(sequence(0, int(high - low))) AS place"
    )
    return candidate_ids.where("low = high OR bit_get(paid, place) = 1").selectExpr(
        "low + place AS ticketid"
    )


def claim_log_changes(claims: DataFrame) -> dict[str, Changes]:
    """Build the changes that append claims to the log, with a marker row that signals when they reach the state."""
    totals = aggregate_by(claims, _RANGE_COLUMNS, paid="sum(paid)", held="sum(held)")
    return {
        _LOG: Changes(
            totals.union(
                _to_claims(claims.sparkSession.range(0, 1, 1, 1), _RECEIPT, *[0] * 6)
            )
        )
    }


class ClaimStateStore:
    """Claim state for a stream whose first step has seeded the log using `claim_log_changes`."""

    def __init__(self, out: StandingTables):
        self._out = out
        if out.has(_PROGRESS):
            self._shelves, self._kept_step = out.read(_PROGRESS).first()
        else:
            self._shelves = max(
                out.read(_LOG).count() // CLAIMS_PER_SHELF, FEWEST_SHELVES
            )
            self._kept_step = -1

    def beside(self, requests: DataFrame, queries: DataFrame) -> DataFrame:
        """Union the `requests` stream with the claims that overlap each batch's `queries` and the log's marker rows."""
        log = self._out.spark.readStream.schema(
            f"{_CLAIM_SCHEMA}, {STEP} bigint"
        ).parquet(self._out.path(_LOG))
        overlapping = lookup_overlapping_claims(
            log.where(f"topic != {_RECEIPT}"), queries, self._shelves
        )
        return union_all([requests, overlapping, log.where(f"topic = {_RECEIPT}")])

    def split(self, batch: DataFrame) -> tuple[DataFrame, int, DataFrame]:
        """Split a batch from `beside` into its requests, their count, and a superset of the claims they overlap."""
        batch, request_count, marker_step = materialize_with_metrics(
            batch,
            "count_if(topic IS NULL)",
            f"coalesce(max({STEP}), -1)",
            spark=self._out.spark,
        )
        self._kept_step = max(self._kept_step, marker_step)
        claims = batch.where(f"topic != {_RECEIPT}").select(*_CLAIM_COLUMNS)
        if self._kept_step + 1 < self._out.resume():
            # With `availableNow`, a run's sales only reach the state in the next run, so read them from the log.
            claims = claims.unionByName(
                self._out.read(_LOG, after_step=self._kept_step)
            )
        return (
            batch.where("topic IS NULL").drop(*_CLAIM_COLUMNS, STEP),
            request_count,
            claims,
        )

    def progress(self) -> dict[str, Content]:
        """Return the shard count and the last step applied to the state, which every step writes for restarts."""
        return {
            _PROGRESS: self._out.spark.sql(
                f"SELECT {self._shelves}L AS shelves, {self._kept_step}L AS kept_step"
            )
        }


def lookup_overlapping_claims(
    claims: DataFrame, queries: DataFrame, num_shards: int
) -> DataFrame:
    """For each micro-batch, emit the running totals of all `claims` whose range overlaps one of its `queries`."""
    first_block, last_block = (
        f"shiftright({bound}, {BLOCK_BITS})" for bound in ("low", "high")
    )
    # A claim that extends beyond the next block gets salt -1, which every route lookup checks.
    claim_salt_sql = f"if({last_block} - {first_block} > 1, -1, pmod({first_block}, {LANES})) AS lane"
    salted_claims = claims.selectExpr(
        *_CLAIM_COLUMNS, "false AS wanted", claim_salt_sql
    )
    blocks_sql = (
        f"sequence({first_block} - 1, least({last_block}, {first_block} + {LANES - 2}))"
    )
    route_salts_sql = (
        f"array(-1L) || transform({blocks_sql}, block -> pmod(block, {LANES}))"
    )
    # A ticket id claim never crosses a block boundary, so its lookup needs only one salt.
    query_salts_sql = f"explode(if(topic = {_TICKET_ID}, array(pmod({first_block}, {LANES})), {route_salts_sql})) AS lane"
    sharded = salted_claims.union(
        queries.selectExpr(*_CLAIM_COLUMNS, "true AS wanted", query_salts_sql)
    ).selectExpr(
        *_CLAIM_COLUMNS,
        "wanted",
        f"pmod(xxhash64(topic, owner, room, lane), {num_shards}) AS shelf",
    )
    return sharded.groupBy("shelf").applyInPandasWithState(
        _process_shard,
        _CLAIM_SCHEMA,
        "claims binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _to_claims(df: DataFrame, *exprs: str | int) -> DataFrame:
    return df.selectExpr(
        *(
            f"bigint({expr}) AS {name}"
            for expr, name in zip(exprs, _CLAIM_COLUMNS, strict=True)
        )
    )


@runs_on_executors
def _process_shard(
    _shelf: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    stored_claims = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
        -1, len(_CLAIM_COLUMNS)
    )
    new_claims, queries = [], []
    for chunk in chunks:
        rows = np.stack([chunk[name].to_numpy() for name in _CLAIM_COLUMNS], axis=1)
        is_query = chunk["wanted"].to_numpy()
        new_claims.append(rows[~is_query])
        queries.append(_sum_by_range([rows[is_query]]))
    if any(map(len, new_claims)):
        stored_claims = _sum_by_range([stored_claims, *new_claims])
        state.update((stored_claims.tobytes(),))
    if len(
        overlapping := stored_claims[
            _overlap_mask(stored_claims, _sum_by_range(queries))
        ]
    ):
        yield pd.DataFrame(overlapping, columns=_CLAIM_COLUMNS)


def _sum_by_range(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Group claims by range and sum their amounts, returning the result sorted by range."""
    claims = np.vstack(arrays)
    group_ids = _ranks(claims[:, : len(_RANGE_COLUMNS)])
    totals = np.zeros((group_ids.max(initial=-1) + 1, len(_CLAIM_COLUMNS)), "<i8")
    totals[group_ids, : len(_RANGE_COLUMNS)] = claims[:, : len(_RANGE_COLUMNS)]
    np.add.at(
        totals[:, len(_RANGE_COLUMNS) :], group_ids, claims[:, len(_RANGE_COLUMNS) :]
    )
    return totals


def _overlap_mask(stored_claims: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return a mask of the stored claims that overlap a query on the same resource. `queries` must be sorted."""
    # Rank the endpoints by resource first, which maps all resources onto a single axis.
    endpoints = [
        claims[:, [0, 1, 2, bound_index]]
        for claims in (stored_claims, queries)
        for bound_index in (3, 4)
    ]
    low, high, query_low, query_high = np.split(
        _ranks(np.vstack(endpoints)), np.cumsum(list(map(len, endpoints[:-1])))
    )
    running_max_high = np.append(-1, np.maximum.accumulate(query_high))
    return running_max_high[np.searchsorted(query_low, high, side="right")] >= low


def _ranks(rows: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row in lexicographic order."""
    order = np.lexsort(rows.T[::-1])
    ranks = np.zeros(len(rows), np.int64)
    ranks[order[1:]] = np.cumsum((rows[order[1:]] != rows[order[:-1]]).any(axis=1))
    return ranks
