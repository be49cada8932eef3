"""Compute a running balance that rejects events it cannot cover, such as orders against stock.

This is not a cumulative sum. With 5 in stock, orders for 4, 3 and 1 are accepted, rejected and
accepted, so every decision depends on all earlier ones. A hot key is still processed in parallel:

1. Simulate each timeline partition with a few likely starting balances. A simulation yields
   the full range of starting balances that produce the same decisions, and their net change.
2. Chain these summaries, a few numbers per partition, from the opening balance. If a balance
   falls outside every known range, continue with an estimate from the nearest range, then retry
   that partition with its incoming balance and all nearby balances at once.
3. Once no estimates remain, evaluate every partition from its exact starting balance.

A partition with enough stock accepts everything. A sold-out one may remain sensitive to its
starting balance, for example when stock is sold in packs of twelve, but the estimate is then off
by less than one pack, which the retry covers. A few passes are therefore usually enough,
regardless of the partition count. Even in the worst case, each pass resolves one more partition,
and no partition is scanned more than a fixed number of times.
"""

import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.operators.arrow import integers
from daybook.operators.timeline import PARTITION_ID_COLUMN, Timeline

log = logging.getLogger(__name__)

_INPUT_COLUMNS = ("_key", "_opening", "_needs", "_change")
_SIMULATION_SCHEMA = "stretch bigint, key bigint, opening bigint, lowest bigint, highest bigint, effect bigint"
_MAX_BALANCE = 2**63 - 1
# Sufficient for every event, exactly zero, and insufficient for any event.
_LIKELY_BALANCES = (_MAX_BALANCE, 0, -_MAX_BALANCE)
# A retry simulates balances at most this far from its estimate.
_MAX_SEARCH_RADIUS = 1 << 14
# After this many retries from an estimate, a partition waits for its exact starting balance.
_SPECULATIVE_RETRIES = 4
# Budget of collected rows per pass, split across retried partitions with at least one each.
_SIMULATIONS_PER_PASS = 200_000

# State carried into a partition: the previous partition's last key and that key's balance.
Carry = tuple[int | None, int | None]
# Null is a valid key, so the "no key" sentinel is NaN, which never compares equal.
_NO_CARRY = (math.nan, None)


def with_guarded_balance(
    timeline: Timeline, opening: Column, required: Column, delta: Column
) -> DataFrame:
    """Add ``short`` and ``balance`` to a timeline that has a single integer key.

    Each key's balance starts at ``opening``. If the balance is below ``required`` and neither is
    null, the event is flagged ``short`` and leaves the balance unchanged. Otherwise ``delta`` is
    added, and a null in either operand makes the balance null from then on. ``balance`` is the
    value after the event. Rows keep their timeline partitions.
    """
    (key,) = timeline.keys
    inputs = zip(_INPUT_COLUMNS, (F.col(key), opening, required, delta))
    events = timeline.rows.withColumns(
        {name: value.cast("bigint") for name, value in inputs}
    )
    carries = _resolve_carries(events) if timeline.stretches > 1 else {}
    schema = (
        StructType(list(timeline.rows.schema))
        .add("short", "boolean")
        .add("balance", "long")
    )
    return events.mapInArrow(partial(_compute_partition_balances, carries), schema)


@dataclass
class Simulation:
    """Starting balances from ``lowest`` to ``highest`` all change by ``effect``, or become null."""

    lowest: int = -_MAX_BALANCE
    highest: int = _MAX_BALANCE
    effect: int | None = 0

    def follow(
        self, start_balance: int, requirements: Sequence, deltas: Sequence
    ) -> None:
        """Apply more events, narrowing the range to balances that produce the same decisions."""
        lowest = self.lowest
        highest = self.highest
        effect = self.effect
        for required, delta in zip(requirements, deltas):
            if effect is None:
                break
            if required is not None and delta != 0:
                threshold = required - effect
                if start_balance < threshold:
                    highest = min(highest, threshold - 1)
                    continue
                lowest = max(lowest, threshold)
            effect = None if delta is None else effect + delta
        self.lowest, self.highest, self.effect = lowest, highest, effect

    def nearest(self, start_balance: int) -> int:
        """Clamp ``start_balance`` to this simulation's range."""
        return min(max(start_balance, self.lowest), self.highest)


@dataclass
class PartitionTail:
    """Simulations for a partition's last key, the only key that can continue into the next one."""

    key: int | None
    opening: int | None
    trials: list[Simulation]
    retries: int = 0


def chain_partition_tails(
    tails: Mapping[int, PartitionTail],
) -> tuple[dict[int, Carry], dict[int, int]]:
    """Return each partition's carry and the starting balances to retry (none if all are exact)."""
    carries, retry_balances, is_exact = {}, {}, True
    partition_ids = sorted(tails)
    for partition_id, next_partition_id in zip(partition_ids, partition_ids[1:]):
        tail = tails[partition_id]
        key, balance = carries.get(partition_id, _NO_CARRY)
        if key != tail.key:
            balance, is_exact = tail.opening, True
        if balance is not None:
            closest = _closest_simulation(tail.trials, balance)
            if closest.nearest(balance) != balance:
                if is_exact or tail.retries < _SPECULATIVE_RETRIES:
                    retry_balances[partition_id] = balance
                is_exact = False
            balance = (
                None
                if closest.effect is None
                else closest.nearest(balance) + closest.effect
            )
        carries[next_partition_id] = (tail.key, balance)
    return carries, retry_balances


def _closest_simulation(simulations: Sequence[Simulation], balance: int) -> Simulation:
    return min(simulations, key=lambda sim: abs(sim.nearest(balance) - balance))


def _resolve_carries(events: DataFrame) -> dict[int, Carry]:
    """Simulate partitions until every carried balance is exact."""
    events = events.select(PARTITION_ID_COLUMN, *_INPUT_COLUMNS)
    tails, retry_balances = {}, {}
    while True:
        pending = (
            events.where(F.col(PARTITION_ID_COLUMN).isin(*retry_balances))
            if retry_balances
            else events
        )
        for row in pending.mapInArrow(
            partial(_simulate_partition, retry_balances), _SIMULATION_SCHEMA
        ).collect():
            tail = tails.setdefault(
                row.stretch, PartitionTail(row.key, row.opening, [])
            )
            tail.trials.append(Simulation(row.lowest, row.highest, row.effect))
        for partition_id in retry_balances:
            tails[partition_id].retries += 1
        carries, retry_balances = chain_partition_tails(tails)
        log.info(
            "%d of %d stretches need another trial", len(retry_balances), len(tails)
        )
        if not retry_balances:
            return carries


def _simulate_partition(
    retries: Mapping[int, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tail, requirements, deltas = None, [], []
    for batch in filter(len, batches):
        keys = integers(batch, "_key")
        batch = batch.slice(keys.index(keys[-1]))
        if tail is None or tail["key"] != keys[-1]:
            partition_id = batch[PARTITION_ID_COLUMN][0].as_py()
            opening = batch["_opening"][0].as_py()
            tail, requirements, deltas = (
                {"stretch": partition_id, "key": keys[-1], "opening": opening},
                [],
                [],
            )
        requirements += integers(batch, "_needs")
        deltas += integers(batch, "_change")
    if tail is None:
        return
    if retries:
        limit = max(_SIMULATIONS_PER_PASS // len(retries), 1)
        simulations = simulate_nearby_balances(
            retries[tail["stretch"]], requirements, deltas
        )[:limit]
    else:
        start_balances = {tail["opening"] or 0, *_LIKELY_BALANCES}
        simulations = [Simulation() for _ in start_balances]
        for simulation, start_balance in zip(simulations, start_balances):
            simulation.follow(start_balance, requirements, deltas)
    rows = [tail | vars(simulation) for simulation in simulations]
    yield pa.RecordBatch.from_pylist(
        rows, pa.schema(dict.fromkeys(rows[0], pa.int64()))
    )


def simulate_nearby_balances(
    estimate: int, requirements: Sequence, deltas: Sequence
) -> list[Simulation]:
    """Simulate all balances within the largest requirement of ``estimate``, nearest first.

    The simulation is vectorised. The vector is updated only for events that are accepted at
    some balances and rejected at others.
    """
    radius = min(
        max(map(abs, filter(None, requirements)), default=0), _MAX_SEARCH_RADIUS
    )
    start_offsets = np.arange(-radius, radius + 1)
    base_balance, offsets, min_offset, max_offset = (
        estimate,
        start_offsets.copy(),
        -radius,
        radius,
    )
    for required, delta in zip(requirements, deltas):
        if required is not None and base_balance + max_offset < required:
            continue
        if delta is None:
            simulation = Simulation()
            simulation.follow(estimate, requirements, deltas)
            return [simulation]
        if required is None or base_balance + min_offset >= required:
            base_balance += delta
        else:
            offsets += delta * (offsets >= required - base_balance)
            min_offset = int(offsets.min())
            max_offset = int(offsets.max())
    effects = offsets - start_offsets
    boundaries = [0, *(np.flatnonzero(np.diff(effects)) + 1).tolist(), len(effects)]
    simulations = [
        Simulation(
            estimate - radius + start,
            estimate - radius + stop - 1,
            base_balance - estimate + int(effects[start]),
        )
        for start, stop in pairwise(boundaries)
    ]
    return sorted(simulations, key=lambda sim: abs(sim.nearest(estimate) - estimate))


def _compute_partition_balances(
    carries: Mapping[int, Carry], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    carry = None
    for batch in filter(len, batches):
        current_key, balance = carry or carries.get(
            batch[PARTITION_ID_COLUMN][0].as_py(), _NO_CARRY
        )
        short_flags, balances = [], []
        for key, opening, required, delta in zip(
            *(integers(batch, name) for name in _INPUT_COLUMNS)
        ):
            if key != current_key:
                current_key, balance = key, opening
            is_short = (
                balance is not None and required is not None and balance < required
            )
            if not is_short and balance is not None:
                balance = None if delta is None else balance + delta
            short_flags.append(is_short)
            balances.append(balance)
        carry = current_key, balance
        yield (
            batch.drop_columns(list(_INPUT_COLUMNS))
            .append_column("short", pa.array(short_flags, pa.bool_()))
            .append_column("balance", pa.array(balances, pa.int64()))
        )
