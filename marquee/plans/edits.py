"""Curation edits and change tracking on the per-title catalog.

An edit names a work by title and year text, normalized like the scraped
keys.  Edits are ordered per key by ``(edited_at, edit_id)``; a later
``delete`` removes the work, and the last ``set`` on a field after the last
delete overrides that field's measures.  Resent edits share an edit id and are
applied once, so reapplying a feed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import (
    cast_names,
    director_names,
    format_money,
    gross_amount,
    rating_value,
    split_items,
    vote_count,
)
from marquee.plans.catalog import (
    SQL_SPLIT_LIST,
    ALL_PARTS,
    PROFILE_CTE_SQL,
    clean_key,
    finalize,
    key_state,
    merge_states,
)
from marquee.schema import KEY, PROFILE_COLUMNS, RATING_TYPE, TOTAL_MONEY_TYPE
from marquee.session import materialize

EDIT_FIELDS = ("genre", "rating", "stars", "votes", "gross")


def normalized_edits(edits: DataFrame) -> DataFrame:
    """Edits with resent copies removed and the key normalized like scraped keys."""
    return clean_key(edits.dropDuplicates(["edit_id"]))


def _key_match(left: DataFrame, right: DataFrame) -> Column:
    return left["title"].eqNullSafe(right["_et"]) & left["year_text"].eqNullSafe(right["_ey"])


def latest_edits(edits: DataFrame) -> DataFrame:
    """Per key: whether its last edit deletes it, and the surviving last set per field."""
    order = F.struct("edited_at", "edit_id")
    is_set = F.col("op") == "set"
    aggs = [
        F.max(F.struct("edited_at", "edit_id", "op")).alias("_last"),
        F.max(F.when(F.col("op") == "delete", order)).alias("_last_delete"),
    ]
    for f in EDIT_FIELDS:
        aggs.append(
            F.max(F.when(is_set & (F.col("field") == f), F.struct("edited_at", "edit_id", "new_value"))).alias(
                f"_set_{f}"
            )
        )
    per_key = normalized_edits(edits).groupBy(*KEY).agg(*aggs)
    out = per_key.select(
        F.col("title").alias("_et"),
        F.col("year_text").alias("_ey"),
        (F.col("_last.op") == "delete").alias("_deleted"),
        *[
            F.when(
                F.col(f"_set_{f}").isNotNull()
                & (
                    F.col("_last_delete").isNull()
                    | (F.struct(F.col(f"_set_{f}.edited_at"), F.col(f"_set_{f}.edit_id")) > F.col("_last_delete"))
                ),
                F.struct(F.col(f"_set_{f}.new_value").alias("v")),
            ).alias(f"_ov_{f}")
            for f in EDIT_FIELDS
        ],
    )
    return out


def apply_title_edits(prof: DataFrame, edits: DataFrame) -> DataFrame:
    """The profile with the latest edits applied: deletes drop keys, sets override measures.

    A set replaces a field's measures with those of a key holding one raw row
    with the new value.  Edits for keys absent from the catalog are ignored.
    """
    latest = latest_edits(edits)
    j = prof.join(latest, _key_match(prof, latest), "left").filter(~F.coalesce(F.col("_deleted"), F.lit(False)))

    def ov(field: str) -> Column:
        return F.col(f"_ov_{field}").isNotNull()

    def v(field: str) -> Column:
        return F.col(f"_ov_{field}.v")

    def sorted_set(c: Column) -> Column:
        return F.array_sort(F.array_distinct(c))

    rating = rating_value(v("rating")).try_cast(RATING_TYPE)
    gross = gross_amount(v("gross")).cast(TOTAL_MONEY_TYPE)
    replaced = {
        "genres": F.when(ov("genre"), sorted_set(split_items(v("genre")))).otherwise(F.col("genres")),
        "max_rating": F.when(ov("rating"), rating).otherwise(F.col("max_rating")),
        "min_rating": F.when(ov("rating"), rating).otherwise(F.col("min_rating")),
        "avg_rating": F.when(ov("rating"), rating).otherwise(F.col("avg_rating")),
        "actors": F.when(ov("stars"), sorted_set(cast_names(v("stars")))).otherwise(F.col("actors")),
        "directors": F.when(ov("stars"), sorted_set(director_names(v("stars")))).otherwise(F.col("directors")),
        "total_votes": F.when(ov("votes"), vote_count(v("votes"))).otherwise(F.col("total_votes")),
        "total_numeric_gross": F.when(ov("gross"), gross).otherwise(F.col("total_numeric_gross")),
        "total_gross": F.when(ov("gross"), format_money(gross)).otherwise(F.col("total_gross")),
    }
    return j.withColumns(replaced).select(*PROFILE_COLUMNS)


def title_edit_history(edits: DataFrame) -> DataFrame:
    """Versioned field values per key with validity intervals.

    Each set is valid from its edit time until the next later edit on the same
    key that sets the same field (NULL is a field of its own) or deletes the
    work.  One pass over a key's edits in reverse finds the next delete, a
    second per field the next set; edits are placed by edit time, not by
    arrival.
    """
    e = normalized_edits(edits).filter(F.col("op").isin("set", "delete"))
    later = Window.partitionBy(*KEY).orderBy("edited_at", "edit_id").rowsBetween(1, Window.unboundedFollowing)
    deleted = F.min(F.when(F.col("op") == "delete", F.col("edited_at"))).over(later)
    same_field = Window.partitionBy(*KEY, "field").orderBy("edited_at", "edit_id")
    sets = e.withColumn("_deleted", deleted).filter(F.col("op") == "set")
    return sets.withColumn("valid_to", F.least(F.lead("edited_at").over(same_field), "_deleted")).select(
        *KEY,
        "field",
        F.col("new_value").alias("value"),
        "edit_id",
        F.col("edited_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def catalog_changes_since(scrapes: DataFrame, t1, t2) -> DataFrame:
    """Keys added or changed between the catalogs as of two arrival times.

    Only keys with rows arriving in ``[t1, t2)`` can change, so the earlier
    state is computed once, the window's rows give a delta state, and only the
    touched keys are merged and compared.  Copies share every value, arrival
    time included, so a scrape id never falls on both sides.
    """
    before = scrapes.filter(F.col("received_at") < F.lit(t1).cast("timestamp"))
    window = scrapes.filter(
        (F.col("received_at") >= F.lit(t1).cast("timestamp")) & (F.col("received_at") < F.lit(t2).cast("timestamp"))
    )
    old_state = key_state(before, ALL_PARTS)
    delta = key_state(window, ALL_PARTS)
    touched = clean_key(window.select(*KEY, "scrape_id")).groupBy(*KEY).agg(
        F.count_distinct("scrape_id").alias("rows_added")
    )
    t = touched.withColumnsRenamed({"title": "_et", "year_text": "_ey"})
    delta = materialize(delta)
    old_touched = materialize(old_state.join(t.select("_et", "_ey"), _key_match(old_state, t), "left_semi"))
    new_prof = finalize(merge_states(old_touched, delta))
    old_prof = finalize(old_touched)
    o = old_prof.select(*[F.col(c).alias("_o_" + c) for c in PROFILE_COLUMNS])
    cmp = new_prof.join(
        o, new_prof["title"].eqNullSafe(o["_o_title"]) & new_prof["year_text"].eqNullSafe(o["_o_year_text"]), "left"
    )
    same = F.lit(True)
    for c in PROFILE_COLUMNS[2:]:
        same = same & F.col(c).eqNullSafe(F.col("_o_" + c))
    present = F.col("_o_airing_status").isNotNull()
    kind = F.when(~present, F.lit("added")).when(~same, F.lit("changed"))
    changed = cmp.withColumn("change_kind", kind).filter(F.col("change_kind").isNotNull())
    return changed.join(t, _key_match(changed, t), "left").select(*KEY, "change_kind", "rows_added")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_EDITS_CTE = """
e AS (
  SELECT DISTINCT edit_id, trim(title, ' ') AS title, replace(year_text, '–', '-') AS year_text,
         op, field, new_value, edited_at
  FROM title_edits
)"""

TITLE_EDIT_HISTORY_SQL = (
    "WITH"
    + _EDITS_CTE
    + """,
s AS (
  SELECT s.title, s.year_text, s.field, s.new_value AS value, s.edit_id, s.edited_at AS valid_from,
         (SELECT min(n.edited_at) FROM e n
          WHERE n.title IS NOT DISTINCT FROM s.title AND n.year_text IS NOT DISTINCT FROM s.year_text
            AND (n.edited_at > s.edited_at OR n.edited_at = s.edited_at AND n.edit_id > s.edit_id)
            AND (n.op = 'delete' OR n.op = 'set' AND n.field IS NOT DISTINCT FROM s.field)) AS valid_to
  FROM e s WHERE s.op = 'set'
)
SELECT *, valid_to IS NULL AS is_current FROM s"""
)

APPLY_TITLE_EDITS_SQL = (
    PROFILE_CTE_SQL.replace("\nprof AS (", "\n" + _EDITS_CTE.strip() + ",\nprof AS (", 1)
    + """,
last AS (
  SELECT title, year_text,
    arg_max(op, (edited_at, edit_id)) AS last_op,
    max((edited_at, edit_id)) FILTER (WHERE op = 'delete') AS last_delete
  FROM e GROUP BY ALL
),
sets AS (
  SELECT e.title, e.year_text, e.field, arg_max(e.new_value, (e.edited_at, e.edit_id)) AS v,
         max((e.edited_at, e.edit_id)) AS at
  FROM e WHERE e.op = 'set' GROUP BY ALL
),
ov AS (
  SELECT s.* FROM sets s JOIN last l
    ON s.title IS NOT DISTINCT FROM l.title AND s.year_text IS NOT DISTINCT FROM l.year_text
  WHERE l.last_delete IS NULL OR s.at > l.last_delete
),
pv AS (
  SELECT title, year_text,
    bool_or(field = 'genre') AS has_genre, any_value(v) FILTER (WHERE field = 'genre') AS v_genre,
    bool_or(field = 'rating') AS has_rating, any_value(v) FILTER (WHERE field = 'rating') AS v_rating,
    bool_or(field = 'stars') AS has_stars, any_value(v) FILTER (WHERE field = 'stars') AS v_stars,
    bool_or(field = 'votes') AS has_votes, any_value(v) FILTER (WHERE field = 'votes') AS v_votes,
    bool_or(field = 'gross') AS has_gross, any_value(v) FILTER (WHERE field = 'gross') AS v_gross
  FROM ov GROUP BY ALL
),
j AS (
  SELECT p.*, pv.* EXCLUDE (title, year_text), l.last_op,
    CASE WHEN regexp_full_match(pv.v_rating, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(pv.v_rating AS DECIMAL(4,1)) END AS nr,
    CAST(COALESCE(TRY_CAST(NULLIF(regexp_extract(replace(replace(pv.v_gross, '$', ''), ',', ''),
                                            '^[0-9]+(\\.[0-9]+)?'), '') AS DECIMAL(18,2)), 0) AS DECIMAL(28,2)) AS ng
  FROM prof p
  LEFT JOIN last l ON p.title IS NOT DISTINCT FROM l.title AND p.year_text IS NOT DISTINCT FROM l.year_text
  LEFT JOIN pv ON p.title IS NOT DISTINCT FROM pv.title AND p.year_text IS NOT DISTINCT FROM pv.year_text
)
SELECT title, year_text, airing_status, year_released, year_ended,
  CASE WHEN has_rating THEN nr ELSE max_rating END AS max_rating,
  CASE WHEN has_rating THEN nr ELSE min_rating END AS min_rating,
  CASE WHEN has_rating THEN nr ELSE avg_rating END AS avg_rating,
  CASE WHEN has_stars THEN COALESCE(list_sort(list_distinct(SPLIT(regexp_extract(v_stars, '(?i)Stars?:([^|]*)', 1)))), [])
       ELSE actors END AS actors,
  CASE WHEN has_stars THEN COALESCE(list_sort(list_distinct(SPLIT(regexp_extract(v_stars, '(?i)Directors?:([^|]*)', 1)))), [])
       ELSE directors END AS directors,
  CASE WHEN has_votes THEN (CASE WHEN v_votes IS NULL THEN NULL ELSE
       COALESCE(TRY_CAST(NULLIF(regexp_extract(replace(v_votes, ',', ''), '^[0-9]+'), '') AS BIGINT), 0) END)
       ELSE total_votes END AS total_votes,
  CASE WHEN has_gross THEN ng ELSE total_numeric_gross END AS total_numeric_gross,
  CASE WHEN has_gross THEN '$' || CAST(ng AS VARCHAR) ELSE total_gross END AS total_gross,
  CASE WHEN has_genre THEN COALESCE(list_sort(list_distinct(SPLIT(v_genre))), []) ELSE genres END AS genres
FROM j WHERE last_op IS DISTINCT FROM 'delete'"""
)
APPLY_TITLE_EDITS_SQL = (
    APPLY_TITLE_EDITS_SQL.replace("SPLIT(v_genre)", SQL_SPLIT_LIST.replace("{x}", "v_genre"))
    .replace(
        "SPLIT(regexp_extract(v_stars, '(?i)Stars?:([^|]*)', 1))",
        SQL_SPLIT_LIST.replace("{x}", "regexp_extract(v_stars, '(?i)Stars?:([^|]*)', 1)"),
    )
    .replace(
        "SPLIT(regexp_extract(v_stars, '(?i)Directors?:([^|]*)', 1))",
        SQL_SPLIT_LIST.replace("{x}", "regexp_extract(v_stars, '(?i)Directors?:([^|]*)', 1)"),
    )
)
