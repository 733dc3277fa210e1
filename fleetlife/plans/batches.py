"""NumPy on Arrow batches, for matrix work that SQL expressions do slowly or not at all.

Only :func:`solve_groups` and :func:`map_sorted_groups` shuffle. Otherwise each task works on the
batches that it already holds, so a group of any size is spread over as many tasks as read it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

import fleetlife
from fleetlife.plans.lookups import Lookup

# Task functions travel with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(fleetlife)

# Equally long output columns by name. A matrix becomes a column of arrays, and NaN becomes null.
Columns = Mapping[str, ArrayLike]

# One row of a lookup table, by column name.
Model = Mapping[str, object]


@dataclass(frozen=True)
class Vectors:
    """A numeric vector for every row of a table, which tasks ``read`` as one matrix per batch."""

    rows: DataFrame
    inputs: tuple[str, ...]
    read: Callable[[pa.RecordBatch], np.ndarray]

    @classmethod
    def of(cls, rows: DataFrame, vector: str) -> Vectors:
        """The vectors given by an SQL expression for an array of doubles."""
        with_vector = rows.selectExpr("*", f"{vector} AS _vector")
        return cls(with_vector, ("_vector",), lambda batch: as_matrix(batch["_vector"]))

    @classmethod
    def of_columns(cls, rows: DataFrame, columns: Sequence[str]) -> Vectors:
        """The vectors that some numeric columns form, with NaN for null."""

        def read(batch: pa.RecordBatch) -> np.ndarray:
            return np.array(
                [batch[x].to_numpy(zero_copy_only=False) for x in columns], float
            ).T

        return cls(rows, tuple(columns), read)

    def converted(
        self, models: Lookup, convert: Callable[[Model | None, np.ndarray], np.ndarray]
    ) -> Vectors:
        """Vectors of the same length, made by ``convert`` from each row's model, if it has one."""
        rows, needed, model_of = _distribute_models(models, self.rows)
        keys, read_original = models.keys, self.read

        def read(batch: pa.RecordBatch) -> np.ndarray:
            matrix = read_original(batch).copy()
            for members in group_row_indices(batch, keys):
                matrix[members] = convert(model_of(batch, members[0]), matrix[members])
            return matrix

        return Vectors(rows, (*self.inputs, *needed), read)

    def as_column(self, name: str, keep: Sequence[str]) -> DataFrame:
        """The columns ``keep`` and each vector as an array."""
        narrow = self.rows.select(*dict.fromkeys([*keep, *self.inputs]))
        read = self.read
        return map_batches(
            narrow, keep, lambda batch: {name: read(batch)}, f"{name} array<double>"
        )

    def summarize(
        self,
        keys: Sequence[str],
        summarize: Callable[[np.ndarray], Columns],
        schema: str,
        min_rows: int = 1,
    ) -> DataFrame:
        """Summarise each key's vectors within each batch; the caller combines the summaries.

        A task first joins its batches until they have ``min_rows`` rows.
        """
        read = self.read

        def results(batch: pa.RecordBatch) -> Iterator[tuple[ArrayLike, Columns]]:
            matrix = read(batch)
            for members in group_row_indices(batch, keys):
                yield members[0], summarize(matrix[members])

        narrow = self.rows.select(*dict.fromkeys([*keys, *self.inputs]))
        return _map_in_arrow(narrow, keys, results, schema, min_rows)

    def summarize_many(
        self,
        keys: Sequence[str],
        summarize: Callable[[np.ndarray, np.ndarray], Columns],
        schema: str,
        min_rows: int = 1,
    ) -> DataFrame:
        """Like :meth:`summarize` in one call per batch, for keys with only a few rows each.

        ``summarize(vectors, sizes)`` gets one key's vectors after another's, and returns one row
        for each key, in that order.
        """
        read = self.read

        def results(batch: pa.RecordBatch) -> Iterator[tuple[ArrayLike, Columns]]:
            groups = _group_index_lists(batch, keys)
            order = groups.values.to_numpy()
            sizes = groups.value_lengths().to_numpy()
            yield order[sizes.cumsum() - 1], summarize(read(batch)[order], sizes)

        narrow = self.rows.select(*dict.fromkeys([*keys, *self.inputs]))
        return _map_in_arrow(narrow, keys, results, schema, min_rows)

    def apply(
        self,
        models: Lookup,
        keep: Sequence[str],
        apply: Callable[[Model, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """The columns ``keep`` and those of ``apply(model, vectors)``, or nulls without a model.

        ``apply`` returns one row per vector, or says in a column ``source`` from which vector
        each of its rows comes.
        """
        rows, needed, model_of = _distribute_models(models, self.rows)
        keys, read = models.keys, self.read

        def results(batch: pa.RecordBatch) -> Iterator[tuple[ArrayLike, Columns]]:
            matrix = read(batch)
            for members in group_row_indices(batch, keys):
                model = model_of(batch, members[0])
                columns = {} if model is None else apply(model, matrix[members])
                yield members[columns.get("source", slice(None))], columns

        narrow = rows.select(*dict.fromkeys([*keep, *self.inputs, *needed]))
        return _map_in_arrow(narrow, keep, results, schema)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as a matrix, with NaN for null entries."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def map_batches(
    rows: DataFrame,
    keep: Sequence[str],
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """The columns ``keep``, and those that ``compute`` returns for the rows of each batch."""
    return _map_in_arrow(
        rows, keep, lambda batch: [(np.arange(len(batch)), compute(batch))], schema
    )


def expand_rows(
    rows: DataFrame,
    keep: Sequence[str],
    expand: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Turn each row into many. Only for rows that pack hundreds of values into arrays."""

    def results(batch: pa.RecordBatch) -> Iterator[tuple[ArrayLike, Columns]]:
        return ((index, expand(batch.slice(index, 1))) for index in range(len(batch)))

    return _map_in_arrow(rows, keep, results, schema)


def deduplicate_within_batches(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` in each batch, as a first step before a full deduplication."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return rows.mapInArrow(run, rows.schema)


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    solve: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Call ``solve`` on each whole group. Only for summaries whose size per group is bounded."""
    output = output_schema(rows, keys, schema)
    arrow_schema = to_arrow_schema(output)

    def run(group):
        first = pa.record_batch({key: pa.repeat(group[key][0], 1) for key in keys})
        return pa.Table.from_batches(
            [_build_output_batch(first, 0, solve(group), arrow_schema)]
        )

    return rows.groupBy(*keys).applyInArrow(run, output)


def map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, on batches of whole groups. Only for groups of bounded size.

    ``compute(batch, groups)`` gets one group's rows after another's, each in ``order``, and the
    number of every row's group.
    """
    output = output_schema(rows, keep, schema)
    arrow_schema = to_arrow_schema(output)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, list(keys)):
            columns = compute(batch, _assign_group_ids(batch, keys))
            kept = batch.select(list(keep))
            yield _build_output_batch(
                kept, np.arange(len(batch)), columns, arrow_schema
            )

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(run, output)
    )


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Batches sorted by ``keys``, cut anew so that no group is in two of them."""
    held, held_key = [], None
    for batch in filter(len, batches):
        groups = _assign_group_ids(batch, keys)
        last_start = int(np.argmax(groups == groups[-1]))
        last_key = batch.select(keys).slice(last_start, 1).to_pylist()
        if last_start or (held and last_key != held_key):
            yield _concat_batches([*held, batch.slice(0, last_start)])
            held = []
        held.append(batch.slice(last_start))
        held_key = last_key
    if held:
        yield _concat_batches(held)


def _coalesce_batches(
    min_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``min_rows`` or more, apart from the last. None is empty."""
    held, n_held = [], 0
    for batch in filter(len, batches):
        held.append(batch)
        n_held += len(batch)
        if n_held >= min_rows:
            yield _concat_batches(held)
            held, n_held = [], 0
    if held:
        yield _concat_batches(held)


def _concat_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    if len(batches) == 1:
        return batches[0]
    columns = [
        pa.concat_arrays(parts) for parts in zip(*(batch.columns for batch in batches))
    ]
    return pa.record_batch(columns, schema=batches[0].schema)


def _map_in_arrow(
    rows: DataFrame,
    keep: Sequence[str],
    results: Callable[[pa.RecordBatch], Iterable[tuple[ArrayLike, Columns]]],
    schema: str,
    min_rows: int = 1,
) -> DataFrame:
    """``results`` yields new columns, each time with the input rows that they belong to."""
    output = output_schema(rows, keep, schema)
    arrow_schema = to_arrow_schema(output)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(min_rows, batches):
            for sources, columns in results(batch):
                yield _build_output_batch(
                    batch.select(list(keep)), sources, columns, arrow_schema
                )

    return rows.mapInArrow(run, output)


def _distribute_models(
    models: Lookup, rows: DataFrame
) -> tuple[DataFrame, list[str], Callable[[pa.RecordBatch, int], Model | None]]:
    """Let tasks find a row's model: the rows, the columns needed, and the function that does it.

    Models too many to broadcast travel with the rows, through a salted join.
    """
    keys = models.keys
    if models.is_small:
        matchable = models.table.dropna(subset=keys).collect()
        by_key = {tuple(row[key] for key in keys): row.asDict() for row in matchable}
        shared = rows.sparkSession.sparkContext.broadcast(by_key)

        def from_broadcast(batch: pa.RecordBatch, index: int) -> Model | None:
            return shared.value.get(tuple(batch[key][index].as_py() for key in keys))

        return rows, keys, from_broadcast

    parameters = [name for name in models.table.columns if name not in keys]

    def from_row(batch: pa.RecordBatch, index: int) -> Model | None:
        model = {name: batch[name][index].as_py() for name in parameters}
        return None if all(value is None for value in model.values()) else model

    return models.join(rows), [*keys, *parameters], from_row


def _group_index_lists(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.ListArray:
    """The positions of the batch's rows, as one list per key."""
    index = pa.table(batch.select(list(keys))).append_column(
        "_row", [np.arange(len(batch))]
    )
    grouped = index.group_by(list(keys), use_threads=False).aggregate(
        [("_row", "list")]
    )
    return grouped["_row_list"].combine_chunks()


def _assign_group_ids(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """A number for each row, which it shares with the rows of the same key."""
    groups = _group_index_lists(batch, keys)
    numbers = np.empty(len(batch), np.int64)
    numbers[groups.values.to_numpy()] = groups.value_parent_indices().to_numpy()
    return numbers


def group_row_indices(batch: pa.RecordBatch, keys: Sequence[str]) -> list[np.ndarray]:
    """The positions of the batch's rows, as one array per key."""
    return [members.values.to_numpy() for members in _group_index_lists(batch, keys)]


def output_schema(rows: DataFrame, kept: Sequence[str], added: str) -> StructType:
    """Some columns of ``rows``, followed by those that ``added`` declares."""
    fields = [StructField(name, rows.schema[name].dataType) for name in kept]
    return StructType([*fields, *DataType.fromDDL(added)])


def _build_output_batch(
    kept: pa.RecordBatch, sources: ArrayLike, columns: Columns, schema: pa.Schema
) -> pa.RecordBatch:
    """``columns`` behind their source rows of ``kept``. A single source serves all of them."""
    length = len(next(iter(columns.values()), sources))
    arrays = kept.take(np.broadcast_to(sources, length).copy()).columns
    for field in list(schema)[len(arrays) :]:
        if not columns:
            arrays.append(pa.nulls(length, field.type))
        elif (values := np.asarray(columns[field.name])).ndim == 2:
            offsets = np.arange(length + 1, dtype=np.int32) * values.shape[1]
            arrays.append(
                pa.ListArray.from_arrays(offsets, values.ravel()).cast(field.type)
            )
        else:
            arrays.append(pa.array(values, field.type, from_pandas=True))
    return pa.record_batch(arrays, schema=schema)
