"""Table contracts as set-based jobs: checks, unique and foreign keys, ids, updates, cascades.

Parquet tables carry no constraints, so each constraint a relational store
would enforce on write is a DataFrame job here.  Changing a stored table
always writes a new snapshot to a new location: Spark must never overwrite a
path it is reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import Table
from .joins import broadcast_if_small
from .ordering import accept_unique_in_order, number_in_order, order_struct


def enforce_checks(df: DataFrame, rules: list[tuple[str, str]], out: str = "violations") -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected); rejected rows list every rule they break, in rule order.

    A rule rejects only when it is FALSE: a NULL operand passes.
    """
    names = F.array_compact(F.array(*[F.when(~F.expr(pred), F.lit(name)) for name, pred in rules]))
    tagged = df.withColumn(out, names)
    return tagged.where(F.size(out) == 0).drop(out), tagged.where(F.size(out) > 0)


def enforce_unique(df: DataFrame, keys: list[str], order: list[str],
                   stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected) on a unique key, within the batch and against ``stored``.

    A row is rejected when a stored row, or an earlier accepted row in
    ``order``, has the same non-NULL key; NULL keys never collide.
    """
    key_ok = F.lit(True)
    for k in keys:
        key_ok = key_ok & F.col(k).isNotNull()
    eligible = F.lit(True)
    base = df
    if stored is not None:
        existing = stored.select(*keys).where(key_ok).distinct().withColumn("_stored", F.lit(True))
        base = base.join(existing, on=keys, how="left")
        eligible = F.col("_stored").isNull()
    tagged = accept_unique_in_order(base, [keys], order, eligible, "_uniq")
    rejected_cond = (F.size("_uniq") > 0)
    if stored is not None:
        rejected_cond = rejected_cond | F.col("_stored").isNotNull()
    rejected = tagged.where(rejected_cond)
    accepted = tagged.where(~rejected_cond)
    drop = ["_uniq"] + (["_stored"] if stored is not None else [])
    return accepted.drop(*drop), rejected.drop(*drop)


def enforce_foreign_keys(child: DataFrame, child_col: str, parent: DataFrame,
                         parent_col: str) -> tuple[DataFrame, DataFrame]:
    """Split child rows into (kept, orphans): orphans have a non-NULL reference with no parent.

    NULL references are kept.  The parent key set is de-duplicated and joined
    with semi and anti joins (broadcast when checked small).
    """
    keys = broadcast_if_small(parent.select(F.col(parent_col).alias("_pk")).where("_pk IS NOT NULL").distinct())
    cond = child[child_col] == keys["_pk"]
    orphans = child.where(F.col(child_col).isNotNull()).join(keys, cond, "left_anti")
    with_parent = child.join(keys, cond, "left_semi")
    kept = with_parent.unionByName(child.where(F.col(child_col).isNull()))
    return kept, orphans


def assign_keys(new_rows: DataFrame, order: list[str], stored_max: Column | int = 0,
                id_col: str = "id") -> DataFrame:
    """Give new rows ids ``stored_max + 1, + 2, …`` in ``order`` and stamp creation times.

    ``created_at`` and ``updated_at`` are the same instant for the whole batch.
    """
    numbered = number_in_order(new_rows, order, out=id_col, start=stored_max)
    now = F.current_timestamp()
    return numbered.withColumn("created_at", now).withColumn("updated_at", now)


def stored_max_id(stored: DataFrame, id_col: str = "id") -> Column:
    """The stored maximum id as a scalar column (0 for an empty table)."""
    # One aggregate; the scalar is a single number, not table data.
    return F.lit(int(stored.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]))


def apply_updates(stored: DataFrame, changes: DataFrame, table: Table, keys: list[str]) -> DataFrame:
    """Apply changed measures to stored rows by key; insert nothing.

    A stored row whose change differs in any measure takes all of the
    change's measures unless they break one of the table's rules (then it
    stays).  ``changed`` marks updated rows; ``updated_at`` moves only on them
    and ``created_at`` never changes.
    """
    measures = [c for c in table.names if c not in keys]
    ch = changes.select(*keys, *[F.col(m).alias(f"_new_{m}") for m in measures])
    differs = F.lit(False)
    for m in measures:
        differs = differs | ~F.col(m).eqNullSafe(F.col(f"_new_{m}"))
    has_change = F.col("_has").isNotNull()
    joined = stored.join(ch.withColumn("_has", F.lit(True)), on=keys, how="left")
    broken = F.lit(False)
    for name, pred in table.rules:
        expr = pred
        for m in measures:
            expr = _rename_ident(expr, m, f"_new_{m}")
        broken = broken | F.coalesce(~F.expr(expr), F.lit(False))
    changed = has_change & differs & ~broken
    out = joined.withColumn("changed", changed)
    for m in measures:
        out = out.withColumn(m, F.when(F.col("changed"), F.col(f"_new_{m}")).otherwise(F.col(m)))
    if "updated_at" in stored.columns:
        out = out.withColumn("updated_at", F.when(F.col("changed"), F.current_timestamp()).otherwise(F.col("updated_at")))
    return out.drop("_has", *[f"_new_{m}" for m in measures])


def _rename_ident(expr: str, name: str, new: str) -> str:
    import re

    return re.sub(rf"\b{re.escape(name)}\b", new, expr)


def delete_cascade(companies: DataFrame, children: dict[str, DataFrame], doomed: DataFrame,
                   key: str = "company_id") -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the ``doomed`` companies (a frame of keys) and every child row of theirs."""
    gone = broadcast_if_small(doomed.select(key).distinct())
    kept_companies = companies.join(gone, on=key, how="left_anti")
    kept_children = {name: df.join(gone, on=key, how="left_anti") for name, df in children.items()}
    return kept_companies, kept_children


def delete_restricted(parent: DataFrame, doomed: DataFrame, children: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Delete parent rows unless a child still references them.

    Returns ``(new_parent, refused)``: ``refused`` lists the doomed keys still
    in use; their parent rows stay.
    """
    in_use = children.select(key).where(F.col(key).isNotNull()).distinct()
    refused = doomed.select(key).distinct().join(in_use, on=key, how="left_semi")
    deletable = doomed.select(key).distinct().join(in_use, on=key, how="left_anti")
    return parent.join(broadcast_if_small(deletable), on=key, how="left_anti"), refused


def rekey(children: DataFrame, mapping: DataFrame, key: str = "company_id",
          old: str = "old_id", new: str = "new_id") -> DataFrame:
    """Carry changed parent ids to child rows; rows with no mapping keep their key."""
    m = broadcast_if_small(mapping.select(F.col(old).alias("_old"), F.col(new).alias("_new")))
    out = children.join(m, children[key] == m["_old"], "left")
    return out.withColumn(key, F.coalesce(F.col("_new"), F.col(key))).drop("_old", "_new")


def upsert(base: DataFrame, batch: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Merge ``batch`` into ``base`` by key: replace matching rows' measures, insert new keys.

    Returns the merged rows with ``_action`` ('kept', 'updated' or 'inserted');
    one full outer join on the key, no per-row lookups.
    """
    b = batch.select(*keys, *[F.col(m).alias(f"_b_{m}") for m in measures]).withColumn("_in_batch", F.lit(True))
    a = base.withColumn("_in_base", F.lit(True))
    j = a.join(b, on=keys, how="full_outer")
    in_batch, in_base = F.col("_in_batch").isNotNull(), F.col("_in_base").isNotNull()
    action = F.when(in_batch & in_base, F.lit("updated")).when(in_batch, F.lit("inserted")).otherwise(F.lit("kept"))
    out = j.withColumn("_action", action)
    for m in measures:
        out = out.withColumn(m, F.when(in_batch, F.col(f"_b_{m}")).otherwise(F.col(m)))
    return out.drop("_in_batch", "_in_base", *[f"_b_{m}" for m in measures])


__all__ = ["enforce_checks", "enforce_unique", "enforce_foreign_keys", "assign_keys", "apply_updates",
           "delete_cascade", "delete_restricted", "rekey", "upsert", "order_struct", "stored_max_id"]
