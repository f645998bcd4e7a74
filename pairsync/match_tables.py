"""Storage for the two match tables, which a source delivers to the input folder and jobs update in the warehouse.

A tenant's matches are read from the input until a job first modifies one. From then on they are stored in the
warehouse, partitioned by tenant and id bucket and sorted by id; jobs rewrite only the partitions that they modify. Each
job starts by ingesting the source's inserts, updates and deletes since the last intake (see ``operators.three_way``).

The partition folders also form a bucketed table. All rows in a folder share one ``SHARD_COLUMN`` value, so a join on
that column shuffles only the other side, and even a hot product with a third of all matches is distributed as evenly
as its match ids. Shard values are chosen so that Spark assigns about the same number of matches to each task.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce
from heapq import heapreplace
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    pmod,
    try_element_at,
    xxhash64,
)

from pairsync.concurrency import run_concurrently
from pairsync.deliveries import (
    DeliveryRejectedError,
    validate_removal_share,
    validate_unique_ids,
)
from pairsync.functions.columns import is_in, literal_struct_array
from pairsync.operators import three_way
from pairsync.operators.joins import partition_local_lookup, build_key_prefilter
from pairsync.operators.shuffles import shuffles_sized_for
from pairsync.operators.three_way import AS_DELIVERED
from pairsync.session import setting
from pairsync.sources.arrivals import DeliveryTracker
from pairsync.sources.buckets import (
    clamp_bucket_count,
    bucketed_folders,
    find_keys_for_buckets,
)
from pairsync.sources.layout import FileLayout
from pairsync.sources.scratch import materialize
from pairsync.sources.warehouse import Transaction, Warehouse

# Each bucket is sorted and written by a single task, so the bucket size bounds the memory needed per task.
ROWS_PER_BUCKET = 50_000
# Below this size, the overhead of opening and closing a file outweighs the gain in parallelism.
MIN_ROWS_PER_BUCKET = 10_000

# Ids up to this value are reserved for the source. Matches inserted by jobs get higher ids.
MAX_SOURCE_ID = 2**62

SHARD_COLUMN = "shard"
INTAKE_LOG_TABLE = "match_intake_log"

_BUCKET_COLUMN = "id_bucket"
_PARTITION_COLUMNS = ["company_code", _BUCKET_COLUMN]
_COPARTITION_JOIN_CONF = "spark.sql.requireAllClusterKeysForCoPartition", "false"

# A transformation of match rows. Like ``merge``, it sets values through ``three_way.overwrite_with_tracking``.
MatchTransform = Callable[[DataFrame], DataFrame]


class MatchIdConflictError(DeliveryRejectedError):
    """A delivered id conflicts with a match inserted by a job. Nothing was ingested."""


class MatchTable:
    """``product_matches`` or ``review_matches`` in a warehouse. Writes are visible through ``Warehouse.read``."""

    def __init__(self, warehouse: Warehouse, name: str = "product_matches"):
        self._warehouse, self._name = warehouse, name
        self._bucket_counts = f"buckets/{name}"
        self._task_count = f"tasks/{name}"
        self._intake = f"intake/{name}"
        self._shards = f"shards/{name}"
        self._task_rows = f"task_rows/{name}"
        self._removal_limit = f"max_removed_share/{name}"

    def limit_removals(self, max_share: float) -> None:
        """Make future intakes reject a delivery that removes more than ``max_share`` of a stored tenant's matches."""
        if not 0 <= max_share <= 1:
            raise ValueError(
                "the share of matches that a delivery may remove must be from 0 to 1"
            )
        if max_share != self._warehouse.mark(self._removal_limit, 1):
            with self._warehouse.transaction() as transaction:
                transaction.set_mark(self._removal_limit, max_share)

    def take_in_arrivals(self, force: bool = False) -> None:
        """Commit the source's inserts, updates and deletes, and log them in ``INTAKE_LOG_TABLE``.

        A value updated by the source overwrites the stored one, even if a job wrote it; all other values are preserved,
        as are matches inserted by jobs. Only files that arrived since the last intake are compared, and ids in older
        files are read only if a file has been removed. Tenants that are still read from the input need no intake.

        Raises ``DeliveryRejectedError`` if new or updated matches have null, duplicate or conflicting ids or, unless
        ``force`` is set, if more matches are removed than ``limit_removals`` allows.
        """
        if not self._stored_tenants():
            return
        tracker = DeliveryTracker(self._warehouse, self._name)
        if tracker.is_unchanged:
            return
        stored = self._warehouse.read_since(self._name, 0)
        new = tracker.new_rows()
        with shuffles_sized_for(stored, new):
            self._take_in(tracker, stored, new, force)

    def _take_in(
        self, tracker: DeliveryTracker, stored: DataFrame, new: DataFrame, force: bool
    ) -> None:
        existing, delivered = self._changed_rows(tracker, stored, new)
        run_concurrently(
            self._warehouse.spark,
            lambda: self._refuse_clashes(existing),
            lambda: validate_unique_ids(delivered),
        )
        if (
            not force
            and (max_share := self._warehouse.mark(self._removal_limit, 1)) < 1
        ):
            validate_removal_share(
                existing.join(delivered, "match_id", "left_anti"),
                self._stored_from_source(),
                max_share,
            )
        merged = materialize(three_way.merge_delivery(existing, delivered, "match_id"))
        affected_keys = existing.select("company_code", "match_id").union(
            merged.select("company_code", "match_id")
        )
        schema_template = (
            delivered
            if delivered.columns == self._warehouse.written_columns(self._name)
            else None
        )

        def append_merged(rows: DataFrame) -> DataFrame:
            return rows.withColumn("_merged", lit(False)).union(
                merged.select(*rows.columns, lit(True))
            )

        def drop_superseded(rows: DataFrame) -> DataFrame:
            affected_ids = affected_keys.selectExpr(
                "match_id", "true AS _touched"
            ).distinct()
            flagged = partition_local_lookup(
                rows,
                affected_ids,
                {"match_id": "match_id"},
                SHARD_COLUMN,
                ~col("_merged"),
            )
            return (
                flagged.filter("_merged OR _touched IS NULL")
                .select(rows.columns)
                .drop("_merged")
            )

        with self._warehouse.transaction() as transaction:
            run_concurrently(
                self._warehouse.spark,
                lambda: self.update(
                    transaction,
                    affected_keys,
                    append_merged,
                    schema_template,
                    drop_superseded,
                ),
                lambda: transaction.append(
                    INTAKE_LOG_TABLE, self._log_entries(existing, delivered, merged)
                ),
                lambda: tracker.note_taken_in(transaction),
            )
            transaction.set_mark(self._intake, self._warehouse.version)

    def has_taken_in_since(self, version: int) -> bool:
        return self._warehouse.mark(self._intake, -1) >= version

    def last_id(self) -> int:
        """Return the id after which new ids are assigned. Inserted matches are never deleted, so no id is reused."""
        job_inserted = self._warehouse.read(self._name).filter(
            col("match_id") > MAX_SOURCE_ID
        )
        return job_inserted.agg(F.max("match_id")).first()[0] or MAX_SOURCE_ID

    def update(
        self,
        transaction: Transaction,
        affected_keys: DataFrame,
        transform: MatchTransform,
        schema_template: DataFrame | None = None,
        then: MatchTransform = lambda rows: rows,
    ) -> None:
        """Rewrite the partitions containing ``affected_keys`` (``company_code``, ``match_id``) using ``transform``.

        This covers each affected match's bucket, or all of a tenant's matches if they are still read from the input.
        The transform may insert and delete affected matches. Passing a ``schema_template`` with the input's columns
        avoids opening input files just to infer the schema. A second transform, ``then``, runs after the result has
        been shuffled by ``SHARD_COLUMN`` for writing, so its joins on that column do not reshuffle the matches.
        """
        warehouse = self._warehouse
        stored_tenants = self._stored_tenants()
        if not warehouse.extends_input(self._name):
            transformed = self.with_shard(
                transaction, transform(warehouse.read(self._name))
            )
            transaction.replace(self._name, then(transformed).drop(SHARD_COLUMN))
            return
        if not (folders := self._folders_of(affected_keys)):
            return
        new_tenants = {code for code, _ in folders} - stored_tenants
        rows = (
            self._moving_in(transaction, new_tenants)
            if new_tenants or schema_template is None
            else three_way.to_stored_rows(schema_template.limit(0))
        )
        if paths := list(
            filter(None, map(warehouse.partitions(self._name).get, folders))
        ):
            rows = rows.unionByName(
                warehouse.read_at(self._name, paths), allowMissingColumns=True
            ).select(rows.columns)
        sharded = self.with_shard(transaction, transform(rows)).repartition(
            transaction.mark(self._task_count), SHARD_COLUMN
        )
        with setting(warehouse.spark, *_COPARTITION_JOIN_CONF):
            self._write(transaction, then(sharded), replaced=folders)

    def update_in_place(
        self,
        transaction: Transaction,
        affected_keys: DataFrame,
        transform: MatchTransform,
    ) -> None:
        """Like ``update``, for a transform that only sets values. Its input is sharded as in ``rewrite_tenants``."""
        warehouse = self._warehouse
        if not warehouse.extends_input(self._name):
            self.update(transaction, affected_keys, lambda rows: rows, then=transform)
        elif folders := set(self._folders_of(affected_keys)):
            with self._by_shard(
                transaction, {code for code, _ in folders}, folders
            ) as sharded_dfs:
                for rows in sharded_dfs:
                    self._write(transaction, transform(rows))

    def rewrite_tenants(
        self,
        transaction: Transaction,
        company_codes: Sequence[str],
        transform: MatchTransform,
        hidden: Sequence[str] = (),
    ) -> DataFrame:
        """Rewrite all of these tenants' matches using ``transform``, and return them with its ``hidden`` columns.

        The transform's input includes ``SHARD_COLUMN``. As long as all its joins include that column as a join key,
        warehouse rows are not shuffled at all, and input rows are shuffled only once.
        """
        warehouse = self._warehouse
        if not warehouse.extends_input(self._name):
            rows = warehouse.read(self._name)
            is_selected = is_in("company_code", company_codes)
            transformed = transform(
                self.with_shard(transaction, rows.filter(is_selected))
            ).drop(SHARD_COLUMN)
            return transaction.replace(
                self._name,
                transformed.unionByName(rows.filter(~is_selected), True),
                hidden,
            )
        with self._by_shard(transaction, set(company_codes)) as sharded_dfs:
            return reduce(
                DataFrame.unionByName,
                [
                    self._write(transaction, transform(rows), hidden)
                    for rows in sharded_dfs
                ],
            )

    def with_shard(self, transaction: Transaction, rows: DataFrame) -> DataFrame:
        """Add ``SHARD_COLUMN``, derived from each row's ``company_code`` and ``match_id``."""
        bucket = _bucket_id(transaction.mark(self._bucket_counts, {}))
        assigned_shard = get(
            _lookup_tenant_value(transaction.mark(self._shards, {}), "array<bigint>"),
            bucket.cast("int"),
        )
        return rows.withColumn(
            SHARD_COLUMN, coalesce(assigned_shard, xxhash64("company_code", bucket))
        )

    def _folders_of(self, matches: DataFrame) -> list[tuple[str, str]]:
        """Collect the matches' partition keys. The result is bounded by the partitions listed in the commit file."""
        bucket = _bucket_id(self._warehouse.mark(self._bucket_counts, {}))
        return list(
            map(tuple, matches.select("company_code", bucket).distinct().collect())
        )

    def _stored_tenants(self) -> set[str]:
        return {code for code, _ in self._warehouse.partitions(self._name)}

    def _stored_from_source(self) -> DataFrame:
        return self._warehouse.read_since(self._name, 0).filter(isnotnull(AS_DELIVERED))

    def _changed_rows(
        self, tracker: DeliveryTracker, stored: DataFrame, new: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored and delivered rows for the source changes that affect the warehouse.

        Rows are joined on id alone, so a match that moves to another tenant keeps the values written by jobs.
        """
        id_stats_exprs = "min(match_id)", "max(match_id)", "count_if(match_id IS NULL)"
        min_id, max_id, null_id_count = new.selectExpr(*id_stats_exprs).first()
        if null_id_count:
            raise DeliveryRejectedError(
                f"{null_id_count} rows of the input's {self._name} have no match_id"
            )
        # Prune by id range, so files that only append higher source ids are not compared with any stored rows.
        stored_in_range = stored.filter(col("match_id").between(min_id, max_id))
        is_stored_tenant = is_in("company_code", self._stored_tenants())
        last_delivery = three_way.reconstruct_last_delivery(stored_in_range, new.schema)
        changed_ids = three_way.find_changed_keys(
            last_delivery, new.filter(is_stored_tenant), "match_id"
        )
        changed_ids = changed_ids.union(
            new.filter(~is_stored_tenant)
            .select("match_id")
            .join(stored_in_range, "match_id", "left_semi")
        )
        if not tracker.only_added:
            source_ids = self._stored_from_source().select("match_id")
            changed_ids = changed_ids.union(
                source_ids.join(tracker.all_rows(), "match_id", "left_anti")
            )
        changed_ids = materialize(changed_ids)
        prefilter = build_key_prefilter(changed_ids)

        def fetch_changed(rows: DataFrame) -> DataFrame:
            return materialize(
                prefilter(rows, ["match_id"]).join(changed_ids, "match_id", "left_semi")
            )

        return tuple(
            run_concurrently(
                self._warehouse.spark,
                lambda: fetch_changed(stored),
                lambda: fetch_changed(new),
            )
        )

    def _refuse_clashes(self, existing: DataFrame) -> None:
        if conflicting_ids := [
            row.match_id
            for row in existing.filter(isnull(AS_DELIVERED)).select("match_id").take(10)
        ]:
            raise MatchIdConflictError(
                f"the input's {self._name} uses ids of inserted matches, such as {conflicting_ids}"
            )

    def _log_entries(
        self, existing: DataFrame, delivered: DataFrame, merged: DataFrame
    ) -> DataFrame:
        """Build an intake log entry per changed match. For a deleted match, this is the only remaining record."""
        changes = three_way.diff_deliveries(
            three_way.reconstruct_last_delivery(existing, delivered.schema),
            delivered,
            "match_id",
        )
        deleted = existing.join(merged, "match_id", "left_anti").withColumn(
            "overruled", array()
        )
        columns = ["match_id", "company_code", "overruled"]
        entries = changes.join(
            merged.select(columns).union(deleted.select(columns)), "match_id"
        )
        version = lit(self._warehouse.version).cast("long")
        return entries.select(
            lit(self._name).alias("table_name"), version.alias("after_version"), "*"
        )

    def _moving_in(
        self, transaction: Transaction, company_codes: set[str]
    ) -> DataFrame:
        """Return the input rows of tenants being stored for the first time, and set their bucket counts.

        Only counts above 1 are recorded. The table's first write also fixes the number of tasks for its shards.
        """
        spark = self._warehouse.spark
        tracker = DeliveryTracker(self._warehouse, self._name)
        rows = tracker.all_rows().filter(is_in("company_code", company_codes))
        if not company_codes:
            return three_way.to_stored_rows(rows)
        tracking_actions = (
            []
            if self._stored_tenants()
            else [lambda: tracker.note_taken_in(transaction)]
        )
        row_counts, *_ = run_concurrently(
            spark, rows.groupBy("company_code").count().collect, *tracking_actions
        )
        bucket_counts, task_count = _allocate_buckets(
            dict(row_counts), int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        transaction.set_mark(
            self._bucket_counts,
            transaction.mark(self._bucket_counts, {}) | bucket_counts,
        )
        transaction.set_mark(
            self._task_count,
            transaction.mark(self._task_count, clamp_bucket_count(spark, task_count)),
        )
        self._deal_shards(transaction, dict(row_counts), bucket_counts)
        return three_way.to_stored_rows(rows)

    def _deal_shards(
        self,
        transaction: Transaction,
        row_counts: Mapping[str, int],
        bucket_counts: Mapping[str, int],
    ) -> None:
        """Assign each bucket of the new tenants, largest first, a shard that maps to the least-loaded task.

        Hashing alone would give some task several full buckets. It balances only small tenants, which are skipped here.
        """
        large_tenants = sorted(
            (code for code in row_counts if 10 * row_counts[code] >= ROWS_PER_BUCKET),
            key=lambda tenant: (-row_counts[tenant], tenant),
        )
        buckets = [
            (row_counts[code] // bucket_counts.get(code, 1), code)
            for code in large_tenants
            for _ in range(bucket_counts.get(code, 1))
        ]
        if not buckets:
            return
        buckets.sort(reverse=True)
        task_loads = list(
            transaction.mark(self._task_rows, [0] * transaction.mark(self._task_count))
        )
        load_heap = sorted((load, task) for task, load in enumerate(task_loads))
        assigned_tasks = []
        for size, _ in buckets:
            assigned_tasks.append(task := load_heap[0][1])
            task_loads[task] += size
            heapreplace(load_heap, (task_loads[task], task))
        shards = {code: [] for code in large_tenants}
        for (_, code), shard in zip(
            buckets,
            find_keys_for_buckets(
                self._warehouse.spark, assigned_tasks, len(task_loads)
            ),
        ):
            shards[code].append(shard)
        transaction.set_mark(self._shards, transaction.mark(self._shards, {}) | shards)
        transaction.set_mark(self._task_rows, task_loads)

    @contextmanager
    def _by_shard(
        self,
        transaction: Transaction,
        company_codes: set[str],
        folders: set[tuple[str, str]] | None = None,
    ) -> Iterator[list[DataFrame]]:
        """Yield the tenants' matches from the input and stored ``folders`` (all by default), partitioned by shard."""
        warehouse = self._warehouse
        new_tenants = company_codes - self._stored_tenants()
        input_rows = self.with_shard(
            transaction, self._moving_in(transaction, new_tenants)
        )
        bucket_spec = transaction.mark(self._task_count), SHARD_COLUMN
        sharded_dfs = [input_rows.repartition(*bucket_spec)] if new_tenants else []
        paths = {
            folder: path
            for folder, path in warehouse.partitions(self._name).items()
            if folder[0] in company_codes
        }
        if folders is not None:
            paths = {
                folder: path for folder, path in paths.items() if folder in folders
            }
        with setting(warehouse.spark, *_COPARTITION_JOIN_CONF), ExitStack() as stack:
            if paths:
                schema = input_rows.withColumn(
                    _BUCKET_COLUMN, lit(None).cast("string")
                ).schema
                bucketed_table = bucketed_folders(
                    warehouse.spark,
                    warehouse.path(self._name),
                    schema,
                    _PARTITION_COLUMNS,
                    paths,
                    bucket_spec,
                )
                sharded_dfs.append(
                    stack.enter_context(bucketed_table).select(input_rows.columns)
                )
            yield sharded_dfs

    def _write(
        self,
        transaction: Transaction,
        rows: DataFrame,
        hidden: Sequence[str] = (),
        replaced: Sequence[tuple] = (),
    ) -> DataFrame:
        """Overwrite the rows' partitions. Spark skips the shuffle if the rows are already partitioned by shard."""
        bucket_spec = transaction.mark(self._task_count), SHARD_COLUMN
        bucketed = rows.repartition(*bucket_spec).withColumn(
            _BUCKET_COLUMN, _bucket_id(transaction.mark(self._bucket_counts, {}))
        )
        hidden_columns = [_BUCKET_COLUMN, SHARD_COLUMN, AS_DELIVERED, *hidden]
        layout = FileLayout(["match_id"], bucket_spec)
        return transaction.replace_partitions(
            self._name,
            bucketed,
            _PARTITION_COLUMNS,
            (),
            hidden_columns,
            layout,
            replaced,
        )


def _allocate_buckets(
    row_counts: Mapping[str, int], shuffle_partitions: int
) -> tuple[dict[str, int], int]:
    """Return the bucket counts of tenants that need more than one bucket, and the total number of tasks.

    To balance tasks, there should be several buckets per shuffle partition. Once buckets reach their maximum size, the
    number of tasks grows with the table instead. A tenant that fits in one full bucket is not split, because a lookup
    of adjacent ids reads row groups from each of the tenant's buckets.
    """
    total_rows = sum(row_counts.values())
    rows_per_bucket = min(
        ROWS_PER_BUCKET,
        max(MIN_ROWS_PER_BUCKET, total_rows // (8 * shuffle_partitions)),
    )
    bucket_counts = {
        code: ceil(size / rows_per_bucket)
        for code, size in row_counts.items()
        if size > ROWS_PER_BUCKET
    }
    return bucket_counts, max(shuffle_partitions, ceil(total_rows / ROWS_PER_BUCKET))


def _lookup_tenant_value(values: Mapping[str, object], data_type: str) -> Column:
    entries = ({"code": code, "value": value} for code, value in values.items())
    tenant_map = map_from_entries(
        literal_struct_array(entries, f"code: string, value: {data_type}")
    )
    return try_element_at(tenant_map, "company_code")


def _bucket_id(bucket_counts: Mapping[str, int]) -> Column:
    bucket_count = coalesce(_lookup_tenant_value(bucket_counts, "bigint"), lit(1))
    return pmod(xxhash64("match_id"), bucket_count).cast("string").alias(_BUCKET_COLUMN)
