"""Find titles that mean the same work although they are spelled differently.

Titles compare by their *form*, their letters and digits without case, accents,
spaces and punctuation, and by their *numbers*, the digits and Roman numerals
that tell parts of a series apart.  An *error* is a letter that is missing, too
many or wrong, or two neighbours swapped.  Forms may differ by errors where
numbers agree, one for every four characters, so that short titles stay apart.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from marquee.functions import normalize_dashes
from marquee.operators.cleaning import fold_key
from marquee.operators.graph import connected_components
from marquee.schema import KEY
from marquee.session import materialize

LETTERS_AN_ERROR = 4
NUMBERS = r"\p{Nd}+|(?<![\p{L}\p{N}])(?=[ivx])x{0,3}(?:ix|iv|v?i{0,3})(?![\p{L}\p{N}])"


def with_forms(df: DataFrame) -> DataFrame:
    """``df`` with the ``form`` and ``numbers`` of its titles; each distinct title is folded once."""
    titles = df.select(F.col("title").alias("_title")).dropna().distinct().withColumn("_fold", fold_key("_title"))
    forms = titles.select(
        "_title",
        F.regexp_replace("_fold", r"[^\p{L}\p{N}]", "").alias("form"),
        F.array_join(F.regexp_extract_all("_fold", F.lit(f"({NUMBERS})"), 1), " ").alias("numbers"),
    )
    return df.join(forms, F.col("title") == F.col("_title")).drop("_title")


def count_errors(a: str, b: str) -> int:
    """The fewest errors that turn ``a`` into ``b``."""
    before, last = [], list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            cost = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
            if i > 1 and j > 1 and x == b[j - 2] and y == a[i - 2]:
                cost = min(cost, before[j - 2] + 1)
            row.append(cost)
        before, last = last, row
    return last[-1]


@F.pandas_udf(IntegerType())
def errors_between(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(map(count_errors, a, b), dtype="int32")


def _without_one(text: Column) -> Column:
    """The text with each of its characters left out in turn."""
    return F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
    )


def _shortened(form: Column, letters: int, most: int) -> Column:
    """The form and what is left of it without up to ``most`` characters, one for each ``letters`` that it has."""
    found = shorter = F.array(form)
    for errors in range(1, most + 1):
        shorter = F.flatten(F.transform(shorter, _without_one))
        found = F.when(F.length(form) >= errors * letters, F.concat(found, shorter)).otherwise(found)
    return F.array_distinct(found)


def close_forms(asked: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """Pairs of an asked and a known form that may mean one work: form, numbers, known_form, known_numbers, errors.

    Each error can be undone by leaving out one character on either side, so
    forms that are close share what is left of them.  Those that do are joined
    on it and compared; empty forms match nothing.  A form leaves hundreds of
    such rests, so only numbers that stand for forms and rests are joined.
    """
    asked = _numbered(asked.select("form", "numbers"))
    known = _numbered(known.select("form", "numbers")).toDF("known_form", "known_numbers", "known_id")
    equal = asked.join(known, F.col("form") == F.col("known_form")).withColumn("errors", F.lit(0))
    # A known form may be shorter than the asked one by as many characters as there are errors.
    left = asked.select("id", F.explode(_shortened(F.col("form"), LETTERS_AN_ERROR, most)).alias("rest"), "numbers")
    right = known.select("known_id", F.explode(_shortened(F.col("known_form"), LETTERS_AN_ERROR - 1, most)).alias("rest"), F.col("known_numbers").alias("numbers"))
    left, right = (side.select(side.columns[0], F.xxhash64("rest", "numbers").alias("rest")) for side in (left, right))
    # Spark takes the rests for as few as the forms, and would send them whole to every executor.
    shared = left.hint("merge").join(right, "rest").select("id", "known_id").distinct()
    met = shared.join(asked, "id").join(known, "known_id").filter((F.col("numbers") == F.col("known_numbers")) & (F.col("form") != F.col("known_form")))
    pairs = met.withColumn("errors", errors_between("form", "known_form"))
    allowed = F.least(F.lit(most), F.floor(F.length("form") / LETTERS_AN_ERROR))
    return equal.unionByName(pairs.filter(F.col("errors") <= allowed)).drop("id", "known_id")


def _numbered(forms: DataFrame) -> DataFrame:
    """The distinct forms that aren't empty, with an ``id``."""
    return materialize(forms.filter("form != ''").distinct().withColumn("id", F.monotonically_increasing_id()))


def match_title_entries(entries: DataFrame, votes: DataFrame, k: int = 5, most: int = 2) -> DataFrame:
    """The ``k`` works that each typed title most likely means: entry_id, rank, title, year_text, errors.

    Works with fewer errors come first, then those of the typed year, then
    those with more votes.  Equal entries are looked up once.
    """
    typed = with_forms(entries.select("entry_id", "title", normalize_dashes(F.col("year_text")).alias("year")))
    typed = materialize(typed.select("entry_id", "form", "numbers", "year"))
    works = materialize(with_forms(votes))
    asked = typed.select("form", "numbers", "year").distinct()
    close = asked.join(close_forms(asked, works, most), ["form", "numbers"])
    order = [F.col("total_votes").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in KEY]]
    # Of all works with one form, an entry can only get the first k and the first k of its year.
    named = works.withColumnsRenamed({"form": "known_form", "numbers": "known_numbers"})
    same_form = ["known_form", "known_numbers"]
    named = named.withColumn("_place", F.row_number().over(Window.partitionBy(*same_form).orderBy(*order)))
    named = named.withColumn("_place_in_year", F.row_number().over(Window.partitionBy(*same_form, "year_text").orderBy(*order)))
    named = materialize(named.filter(F.col("_place_in_year") <= k))
    in_year = named.filter(F.col("_place") > k).withColumn("year", F.col("year_text"))
    found = close.join(named.filter(F.col("_place") <= k), same_form).unionByName(close.join(in_year, [*same_form, "year"]))
    best = Window.partitionBy("form", "numbers", "year").orderBy(
        "errors", F.coalesce(F.col("year") == F.col("year_text"), F.lit(False)).desc(), *order
    )
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    answers = ranked.withColumnsRenamed({name: f"_{name}" for name in ("form", "numbers", "year")})
    same = (F.col("form") == F.col("_form")) & (F.col("numbers") == F.col("_numbers")) & F.col("year").eqNullSafe(F.col("_year"))
    return typed.join(answers, same).select("entry_id", "rank", *KEY, "errors")


def title_spelling_clusters(clean: DataFrame, most: int = 1) -> DataFrame:
    """Group title spellings of one work, closed transitively.

    A spelling is a distinct (title, year_text).  Only those with the same
    digits in their year text can be one work, so remakes stay apart.  Returns
    title, year_text, the cluster's smallest spelling (cluster_title,
    cluster_year_text) and its number of spellings.
    """
    years = F.coalesce(F.regexp_replace("year_text", "[^0-9]", ""), F.lit(""))
    spellings = materialize(with_forms(clean.select(*KEY).distinct()).select(F.struct(*KEY).alias("node"), "form", "numbers", years.alias("years")))
    # All spellings with one form and year are linked to the smallest of them, and close forms through these.
    heads = materialize(spellings.groupBy("form", "numbers", "years").agg(F.min("node").alias("head")))
    to_head = spellings.filter("form != ''").join(heads, ["form", "numbers", "years"]).select(F.col("node").alias("src"), F.col("head").alias("dst"))
    known = heads.select(F.col("form").alias("known_form"), F.col("numbers").alias("known_numbers"), "years", F.col("head").alias("dst"))
    close = close_forms(heads, heads, most).join(heads, ["form", "numbers"]).join(known, ["known_form", "known_numbers", "years"])
    links = to_head.unionByName(close.select(F.col("head").alias("src"), "dst")).filter("src != dst")
    edges = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    found = connected_components(spellings.select("node"), edges)
    sizes = found.groupBy("component").agg(F.count("*").alias("spellings"))
    return found.join(sizes, "component").select(
        F.col("node.title").alias("title"),
        F.col("node.year_text").alias("year_text"),
        F.col("component.title").alias("cluster_title"),
        F.col("component.year_text").alias("cluster_year_text"),
        "spellings",
    )
