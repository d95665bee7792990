"""Text operators against brute force, on small made-up rows with nulls, empty and long texts, ties and repeats."""

from __future__ import annotations

import hashlib
import io
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import chunks, mixing, packing, private_data, repeated_strings, shingle_join, token_files, tokens, toxicity

SYLLABLES = "ka lo mi tu re sa no vi pe du".split()
SCHEMA = "doc_id long, text string, lang string, source string, n long, copies string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: plain ones, copies, near copies, shared passages and odd ones."""
    rng = random.Random(4)
    texts: list[str | None] = [words(rng, rng.randint(5, 250)) for _ in range(60)]
    shared, base = words(rng, 120), words(rng, 200).split()
    texts += [f"{words(rng, 20)} {shared} {words(rng, 20)}" for _ in range(6)]
    for _ in range(12):
        changed = base.copy()
        changed[rng.randrange(200)] = "new"
        texts.append(" ".join(changed))
    texts += [texts[0]] * 5 + [None, None, "", " \t\n", "one", "One", "é" * 900, "la " * 9000, "x\x01y <|endoftext|> 日本語 ÀÉ."]
    return [(i, text, "en", None if i % 7 == 0 else f"s{i % 3}", i, "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


def encoded(rows: list[tuple]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    return {row[0]: tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1] for row in rows}


def test_added_tokens_keep_their_ids():
    # Made-up texts around the strings of added tokens.
    texts = ["a<|endoftext|>b", "<|endoftext|>", "A.<|ENDOFTEXT|>b", None, "Plain, text.", "x <|startoftext|>. Y<|endoftext|><|endoftext|>", ""]
    ids, ends = tokens.WordEncoder(tokens.tokenizer_path()).encode(pa.array(texts), 1)
    got = [part.tolist() for part in np.split(ids, ends[1:-1])]
    assert got == list(encoded(list(enumerate(texts))).values())
    assert 49407 in got[0] and 49407 not in got[2]


def test_packing_places_every_token_once(docs, rows):
    want, filled = encoded(rows), defaultdict(list)
    got = packing.pack(docs, tokens.tokenizer_path(), size=512).collect()
    pieces = defaultdict(list)
    for row in got:
        pieces[row.doc_id].append((row.piece, row.start, np.frombuffer(row.ids, "<u4").tolist()))
        filled[row.sequence_id].append((row.offset, row.length))
    for doc_id, ids in want.items():
        own = sorted(pieces[doc_id])
        assert sum((part for *_, part in own), []) == ids
        assert [start for _, start, _ in own] == list(range(0, len(ids), 512))
    for own in filled.values():
        ends = [0, *(offset + length for offset, length in sorted(own))]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 512


def test_fullest_sequence_closes_first():
    fit = packing.BestFit(size=10, most=2)
    assert [fit.place(n) for n in (7, 6, 5)] == [(0, 0), (1, 0), (2, 0)]
    assert fit.place(3) == (1, 6)  # sequence 0 had the least free space and is closed
    assert fit.place(5) == (2, 5)


def test_token_files_round_trip(spark, docs, rows, scratch):
    want, start = encoded(rows), 0
    files = token_files.write_token_files(docs, f"file://{scratch}/token-files", tokens.tokenizer_path())
    got = {row.doc_id: row for row in token_files.read_token_files(files).collect()}
    for doc_id in sorted(want):
        assert (got[doc_id].start, np.frombuffer(got[doc_id].ids, "<u4").tolist()) == (start, want[doc_id])
        start += len(want[doc_id])
    assert {row.doc_id for row in token_files.read_token_files(files, wanted=[3, 7]).collect()} == {3, 7}


def test_damaged_frame_is_noticed():
    class Kept(io.BytesIO):
        def close(self):
            pass

    sink = Kept()
    writer = token_files.FrameWriter(sink)
    writer.add(1, np.arange(50, dtype="<u2").tobytes())
    writer.add(None, b"")
    writer.close()
    assert [(doc_id, before, len(ids)) for doc_id, before, ids in token_files.read_documents(sink)] == [(1, 0, 50), (None, 50, 0)]
    data = bytearray(sink.getvalue())
    data[data.index(b"\x28\xb5\x2f\xfd") + 20] ^= 1
    with pytest.raises(Exception):
        list(token_files.read_documents(io.BytesIO(bytes(data))))


@pytest.mark.parametrize("most", [4000, 2])
def test_repeated_strings_match_brute_force(docs, rows, most):
    texts = {row[0]: (row[1] or "").encode() for row in rows}
    seen = Counter(text[i : i + 400] for text in texts.values() for i in range(len(text) - 399))
    got = {row.doc_id: row for row in repeated_strings.remove_repeated(docs, 400, most).collect()}
    assert len(got) == len(texts)
    for doc_id, text in texts.items():
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                covered[i : i + 400] = True
        assert bytes(got[doc_id].kept) == np.frombuffer(text, np.uint8)[~covered].tobytes()
        assert len(got[doc_id].removed) == (np.diff(np.append(0, covered.astype(int))) == 1).sum()


def test_repeated_passages_go_once(docs, rows):
    got = {row.doc_id: row for row in chunks.remove_repeated_passages(docs).collect()}
    for row in rows:
        own = got[row[0]]
        assert own.n_removed == len((row[1] or "").encode()) - len((own.text or "").encode())
        assert (own.text is None) == (row[1] is None)
    assert all(own.n_repeated > 400 for doc_id, own in got.items() if 60 <= doc_id < 66)
    assert [got[doc_id].n_removed > 400 for doc_id in range(60, 66)] == [False] + [True] * 5
    assert not any(got[doc_id].n_removed for doc_id in range(60))


def test_shared_passages_go_whole(spark):
    """Against all strings of 200 bytes, on made-up texts that share passages of 250 bytes and more."""
    rng = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz     éß日"

    def prose(n: int) -> str:
        return "".join(rng.choices(letters, k=n))

    passages = [prose(rng.randint(250, 400)) for _ in range(150)]
    parts = [[prose(rng.randint(0, 300))] for _ in range(200)]
    for passage in passages:
        for own in rng.sample(parts, rng.randint(2, 4)):
            own += [passage, prose(rng.randint(5, 300))]
    texts = ["".join(own) for own in parts]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(7, texts[7])], "doc_id long, text string").repartition(4)
    got = {row.doc_id: row for row in chunks.remove_repeated_passages(docs).collect()}
    seen, last = set(), Counter(data[i : i + 200] for data in map(str.encode, texts) for i in range(len(data) - 199))
    for doc_id, text in enumerate(texts):
        data = text.encode()
        again, copied = np.zeros(len(data), bool), np.zeros(len(data), bool)
        for i in range(len(data) - 199):
            again[i : i + 200] |= last[data[i : i + 200]] > 1
            copied[i : i + 200] |= data[i : i + 200] in seen
            seen.add(data[i : i + 200])
        left = np.frombuffer(data, np.uint8)[~copied].tobytes().decode(errors="ignore")
        assert abs(len(got[doc_id].text) - len(left)) <= 2 * got[doc_id].n_spans  # a character may share its first bytes
        assert abs(got[doc_id].n_repeated - again.sum()) <= 6 * len(parts[doc_id])
        assert got[doc_id].n_removed == len(data) - len(got[doc_id].text.encode())


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_document_groups_match_brute_force(docs, rows, size, percent):
    sets = {}
    for row in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        sets[row[0]] = {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if own == old else own for i, own in group.items()}
    got = shingle_join.near_documents(docs, size, percent).collect()
    assert {(row.doc_id, row.n_shingles, row.component_id) for row in got} == {(i, len(sets[i]), group[i]) for i in sets}


def test_variants_that_do_not_link_never_meet_in_pairs(spark, monkeypatch):
    # Made-up variants of one text: each has four words of its own, too many to link with another.
    rng, texts = random.Random(8), []
    base = [f"word{i}" for i in range(150)]
    for i in range(40):
        changed = base.copy()
        for at in (10, 45, 80, 115):
            changed[at + rng.randrange(30)] = f"own{i}x{at}"
        texts.append((i, " ".join(changed)))
    asked, compare = [], shingle_join.open_groups

    def counted(docs, queries, *others):
        asked.append(queries.count())
        return compare(docs, queries, *others)

    monkeypatch.setattr(shingle_join, "open_groups", counted)
    got = shingle_join.near_documents(spark.createDataFrame(texts, "doc_id long, text string"), 4, 85).collect()
    assert all(row.component_id == row.doc_id for row in got) and len(got) == 40
    assert asked[-1] <= 40


def test_only_sets_within_reach_are_sent(spark):
    marked = []
    for i, own in enumerate((range(100), range(5, 105), range(40, 140))):
        hashes = np.sort(shingle_join.mix(np.array(own, np.uint64)))
        marked.append((i, len(own), bytearray(shingle_join._marks(hashes))))
    marked = spark.createDataFrame(marked, "doc_id long, n long, marks binary")
    queries = spark.createDataFrame([(0, 1), (0, 2)], "query long, group long")
    members = spark.createDataFrame([(1, 0, 1), (2, 0, 2)], "group long, part int, member long")
    assert shingle_join.within_reach(queries, members, marked, 85).collect() == [(0, 1)]


def test_mixture_comes_near_its_targets(docs, rows):
    plan = mixing.plan_mixture(docs).collect()
    assert len(plan) == len(rows)
    assert all(row.copies in (0, 1, 2) for row in plan)
    taken, sizes = Counter(), Counter()
    for row in plan:
        taken[row.source] += row.copies * row.size
        sizes[row.source] = max(sizes[row.source], row.size)
    for source, target in {(row.source, row.target) for row in plan}:
        assert abs(taken[source] - target) <= sizes[source]
    assert sorted(plan, key=str) == sorted(mixing.plan_mixture(docs).collect(), key=str)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(row.copies for row in plan)


def test_targets_reshare_what_full_sources_leave():
    targets = mixing.source_targets([("a", 10), ("b", 100), (None, 100)])
    assert targets[0] == 20 and sum(targets) == pytest.approx(315)
    assert targets[1] == pytest.approx(2 * targets[2])


def test_surrogates_are_consistent_and_distinct(spark):
    # Made-up entities in their usual forms.
    texts = [
        "Write to ann.lee@site.example or call +1 (212) 555-0101.",
        "ANN.LEE@SITE.EXAMPLE and +1 212-555-0101; card 4111 1111 1111 1111, server 10.1.2.3",
        'Mrs. Anna Berg met Mr Paul Stone. token = "0123456789abcdef0123456789abcdef01234567"',
        "Господин Иван Петров", "nothing here", "", None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [row.text for row in private_data.replace_private(docs, b"key").orderBy("doc_id").collect()]
    assert got[4:] == texts[4:]
    for original in ("ann.lee", "555-0101", "4111 1111", "10.1.2.3", "Anna", "Stone", "0123456789abcdef", "Петров"):
        assert not any(original.lower() in (text or "").lower() for text in got)
    email = re.search(r"\S+@\S+example\.org", got[0])[0]
    assert email.upper() in got[1]
    assert re.sub(r"\D", "", got[0].split("call")[1]) in re.sub(r"\D", "", got[1].split(";")[0])
    assert re.search(r"card \d{4} \d{4} \d{4} \d{4}, server 10\.", got[1])
    assert re.search(r"[А-Яа-яё]+ [А-Яа-яё]+$", got[3])


def test_mentions_of_a_name_agree(spark):
    # Made-up people.
    texts = [
        "Mr Paul Stone met us. Later Mr Stone left; Paul Stone agreed. Stone's car, Paul\nStone, Stonehenge.",
        "Mrs Rita Stone wrote to P. Stone.", "Paul Stone, without a title anywhere.",
        *(f"Mr {first}{last} Stone" for first in ("Al", "Be", "Ce", "De", "Fe", "Ge", "He", "Ke", "Le", "Me") for last in "aeio"),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [row.text for row in private_data.replace_private(docs, b"key").orderBy("doc_id").collect()]
    given, family = re.match(r"Mr (\S+) (\S+) met", got[0]).groups()
    assert "Paul" not in given and family != "Stone"
    assert got[0] == texts[0].replace("Stonehenge", "#").replace("Stone", family).replace("Paul", given).replace("#", "Stonehenge")
    assert re.fullmatch(rf"Mrs (?!Rita)\S+ {family} wrote to P\. {family}\.", got[1])
    assert got[2] == texts[2]
    assert all(text.endswith(f" {family}") for text in got[3:])
    assert len({text.split()[1] for text in got[3:]} | {given}) == 41


def test_no_part_of_a_name_stays(spark):
    # Made-up people with names of many forms.
    texts = [
        "Mr McDonald met Mr Paul Stone. Paul and PAUL STONE agreed. STONE left, Paulette stayed.",
        "Mrs O'Brien called Frau Lindqvist-Berg; O'Brien was out.",
        "Sr. Juan de la Cruz y Vega wrote. Señora de la Cruz answered Juan.",
        "Dr. QUILLON saw Quillon.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [row.text for row in private_data.replace_private(docs, b"key").orderBy("doc_id").collect()]
    for name in ("McDonald", "Donald", "Stone", "Brien", "Lindqvist", "Berg", "Juan", "Cruz", "Vega", "Quillon"):
        assert not any(re.search(rf"\b{name}\b", text, re.I) for text in got), name
    given, family, *rest = re.match(r"Mr \S+ met Mr (\S+) (\S+)\. (\S+) and (\S+) (\S+) agreed\. (\S+) left, Paulette stayed\.", got[0]).groups()
    assert rest == [given, given.upper(), family.upper(), family.upper()]
    assert re.fullmatch(r"Sr\. (\S+) de la \S+ y \S+ wrote\. Señora de la \S+ answered \1\.", got[2])
    assert re.fullmatch(r"Dr\. (\S+) saw (\S+)\.", got[3]).group(1) == re.search(r"saw (\S+)\.", got[3]).group(1).upper()


def test_texts_with_private_data_are_searched(spark):
    digits = [chr(zero) for zero, value in private_data._digits().items() if value == "0"]
    # Made-up numbers in the digits of every script, and a made-up secret after a no-break space.
    texts = ["".join(chr(ord(zero) + int(c)) if c.isdigit() else c for c in "055-123-4567") for zero in digits]
    texts += ["token =\u00a0'abcdefgh'", "Mr Stone", "a@b.example"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = private_data.replace_private(docs, b"key").orderBy("doc_id").collect()
    assert all(private_data.find_private(text) for text in texts)
    assert [row.n_replaced for row in got] == [1] * len(texts)
    plain = {row.text.translate(private_data._digits()) for row in got[: len(digits)]}
    assert len(digits) > 60 and len(plain) == 1 and plain != {"055-123-4567"}
    assert not any(row.text.isascii() for row in got[1 : len(digits)])


def test_colliding_surrogates_draw_again(spark, monkeypatch):
    entities = spark.createDataFrame([("ip", f"1.1.1.{i}", "") for i in range(40)], private_data.FOUND)
    monkeypatch.setattr(private_data, "surrogate", lambda key, kind, value, gender, attempt: f"{hash_of(value, attempt) % 60}")
    made = private_data.surrogates(entities, b"", private_data.Scratch(spark)).collect()
    assert len({row.value for row in made}) == len({row.made for row in made}) == 40


def hash_of(value: str, attempt: int) -> int:
    return int(hashlib.sha256(f"{value}{attempt}".encode()).hexdigest(), 16)


def test_toxic_words_are_learned(spark):
    rng = random.Random(1)
    marks = ["grumblefish", "snotgoblin"]  # stand for insults
    texts = [words(rng, 60) + (f" {rng.choice(marks)} " if i % 4 == 0 else " ") + words(rng, 60) for i in range(600)]
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)] + [(600, None, None), (601, "", "fr")], "doc_id long, text string, lang string")
    labels = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels.filter("doc_id < 400"))
    got = toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
    assert sum(row.toxic == (row.doc_id % 4 == 0) for row in got[400:600]) >= 195
    assert not got[600].toxic and 0 <= got[601].toxicity <= 1


def test_thresholds_come_from_all_labels(spark):
    rng = random.Random(2)
    # Made-up texts; every twelfth is in a rare language, and "grumblefish" stands for an insult.
    rows = [(i, words(rng, 30) + " grumblefish" * (i // 12 % 3 == 0), "rare" if i % 12 == 0 else "en", int(i // 12 % 3 == 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    net, thresholds = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"), most=200)
    assert set(thresholds) == {None, "en", "rare"}
    got = toxicity.score_toxicity(docs.withColumnRenamed("toxic", "label"), (net, thresholds)).collect()
    assert sum(row.toxic == bool(row.label) for row in got) >= 1190


def test_best_threshold_has_the_highest_f1():
    counts = {100: [0, 5], 50: [1, 4], -20: [3, 1], -300: [90, 0]}  # other and toxic texts
    cut = toxicity.best_threshold(counts)
    assert -19 / toxicity.BINS < np.log(cut / (1 - cut)) < 50 / toxicity.BINS


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack(empty, tokens.tokenizer_path()).count() == 0
    assert repeated_strings.remove_repeated(empty).count() == 0
    assert chunks.remove_repeated_passages(empty).count() == 0
    assert shingle_join.near_documents(empty).count() == 0
    assert mixing.mix(empty).count() == 0
    assert private_data.replace_private(empty, b"key").count() == 0
    model = toxicity.train(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(empty, model).count() == 0
