"""The corpus operators against plain Python versions, on small tables with odd rows."""

from __future__ import annotations

import gzip
import io
import itertools
import json
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import (
    byte_bpe,
    decontaminate,
    line_dedup,
    quality_rules,
    secrets,
    simhash,
    substring_dedup,
    tool_calls,
    toxicity,
    warc,
)
from landfall.plans.scratch import written

WORDS = [f"w{i}" for i in range(400)]


def some_text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    """Nulls, empty and repeated texts, passages in common, one very long text and a repeated id."""
    passage, other = some_text(1, 60), some_text(2, 40)
    return [
        (None, passage),
        (1, None),
        (2, ""),
        (3, passage),
        (4, passage),
        (5, f"{some_text(3, 20)} {passage}\n{other}"),
        (6, f"{other}\n{some_text(4, 12)}\n{other}"),
        (7, some_text(5, 30_000) + " " + other),
        (8, " \t\n"),
        (8, other + " end"),
        (9, some_text(6, 13)),
        (10, some_text(6, 13)),
    ]


def test_repeated_passages(documents, rows):
    size = 13
    first: dict[tuple, int] = {}
    for doc_id, text in rows:
        words = (text or "").split()
        for i in range(len(words) - size + 1):
            if doc_id is not None:
                key = tuple(words[i : i + size])
                first[key] = min(first.get(key, doc_id), doc_id)
    expected = []
    for doc_id, text in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - size + 1):
            if doc_id is not None and first[tuple(words[i : i + size])] < doc_id:
                gone |= set(range(i, i + size))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc_id, len(words), len(gone), kept))
    found = substring_dedup.remove_repeated_passages(documents(*rows))
    found = found.select("doc_id", "n_words", "n_removed", "kept").collect()
    assert Counter(map(tuple, found)) == Counter(expected)


def test_near_duplicate_groups(spark, documents, rows):
    found = simhash.near_duplicates(documents(*rows)).collect()
    marks = [r.fingerprint for r in found]
    groups = list(range(len(marks)))
    for a, b in itertools.combinations(range(len(marks)), 2):
        if ((marks[a] ^ marks[b]) & (1 << 64) - 1).bit_count() <= 2:
            groups = [groups[a] if g == groups[b] else g for g in groups]
    for i, row in enumerate(found):
        ids = [r.doc_id for r, g in zip(found, groups, strict=True) if g == groups[i]]
        assert row.component_id == min((x for x in ids if x is not None), default=None)
    kept = simhash.keep_one(documents(*rows))
    assert kept.count() == len(set(groups)) and "digest" in kept.columns


@pytest.mark.parametrize("max_bits", [1, 2])
def test_crowded_postings_lose_no_link(spark, max_bits):
    near = [5 ^ (1 << i) ^ (1 << j) for i in range(0, 40, 3) for j in range(0, 40, 3)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in [*near, 5, 77 << 50]})
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")

    def groups(max_posting):
        links = simhash.fingerprint_links(table, max_bits, max_posting)
        parent = {v: v for v in values}
        for link in links.collect():
            a, b = parent[link.a], parent[link.b]
            parent = {k: min(a, b) if p in (a, b) else p for k, p in parent.items()}
        return parent

    assert groups(2) == groups(10_000)


def test_common_lists_tell_how_many_bytes_are_shared():
    for shared in itertools.chain.from_iterable(itertools.combinations(range(8), n) for n in range(9)):
        lists = sum(set(chosen) <= set(shared) for chosen in simhash.POSITIONS)
        assert lists == {8: 14, 7: 7, 6: 3}.get(len(shared), lists if lists < 2 else None)


@pytest.mark.parametrize("max_bits", [1, 2])
def test_tallied_pairs_equal_comparing_all(spark, max_bits):
    random_bits = random.Random(6)
    values = {0, -1}
    for _ in range(40):
        start = random_bits.getrandbits(64)
        for flips in range(4):
            flipped = start ^ sum(1 << i for i in random_bits.sample(range(64), flips))
            values.add(flipped - (1 << 64) if flipped >> 63 else flipped)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {(r.a, r.b) for r in simhash.fingerprint_links(table, max_bits).collect()}
    differ = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert found == {(a, b) for a in values for b in values if a < b and differ(a, b) <= max_bits}


def test_repeated_lines(documents):
    line = "one two three four five six seven eight nine ten eleven"
    table = documents(
        (1, f"{line}\nshort"),
        (2, f"{line}\n\nnew"),
        (3, line.replace("five", "FIVE") + "\nshorter"),
        (4, line + " twelve"),
        (5, line.replace("one", "x").replace("ten", "y")),
        (6, "short\nshort"),
        (7, None),
        (None, line),
    )
    texts = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table).collect()}
    assert texts == {
        1: f"{line}\nshort",
        2: "\nnew",
        3: "shorter",
        4: "",
        5: line.replace("one", "x").replace("ten", "y"),
        6: "",
        7: None,
        None: line,
    }


def test_lines_that_differ_by_two_words(documents):
    line = some_text(20, 40)
    words = line.split()
    two = " ".join(["x", *words[1:30], "y", *words[31:]])
    moved = " ".join([*words[:5], *words[6:20], "z", *words[20:]])
    three = " ".join(["a", *words[1:20], "b", *words[21:39], "c"])
    table = documents((1, line), (2, two), (3, moved), (4, three))
    texts = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table).collect()}
    assert texts == {1: line, 2: "", 3: "", 4: three}
    one = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table, max_edits=1).collect()}
    assert one == {1: line, 2: two, 3: moved, 4: three}


def test_near_lines_share_keys():
    within = lambda a, b, edits: line_dedup.within_edits(np.array(a), np.array(b), edits)
    assert within([1, 2, 3], [1, 3], 1) and not within([1, 2], [2, 1], 1) and within([1, 2], [2, 1], 2)
    pick = random.Random(3)
    for _ in range(3000):
        edits = pick.choice([1, 2, 3])
        line = [pick.randrange(9) for _ in range(pick.randrange(10 * edits, 50))]
        other = list(line)
        for _ in range(edits):
            at = pick.randrange(len(other))
            other[at : at + pick.randrange(2)] = [pick.randrange(9)] * pick.randrange(2)
        allowed = min(edits, min(len(line), len(other)) // 10)
        if within(line, other, allowed):
            parts = [set(line_dedup.part_keys([b"%d" % w for w in x], 10, edits)) for x in (line, other)]
            rests = [set(line_dedup.rest_keys(np.array(x), 10, edits).tolist()) for x in (line, other)]
            assert not allowed or parts[0] & parts[1] and rests[0] & rests[1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_line_dedup_equals_comparing_all_lines(documents, max_edits):
    """Groups of near copies of long and short lines that are mostly not near the first of their group."""
    pick, lines = random.Random(max_edits), []
    for base_words in (12, 25, 60, 260):
        group = [some_text(base_words, base_words).split()]
        for _ in range(45):
            own = list(pick.choice(group))
            for _ in range(pick.randrange(1, 5)):
                at = pick.randrange(len(own))
                own[at : at + pick.randrange(2)] = [pick.choice(WORDS)] * pick.randrange(2)
            group.append(own)
        lines += group
    pick.shuffle(lines)
    gone = set()
    for i, line in enumerate(lines):
        for earlier in lines[:i]:
            allowed = min(max_edits, min(len(line), len(earlier)) // 10)
            if line == earlier or line_dedup.within_edits(np.array(line), np.array(earlier), allowed):
                gone.add(i)
                break
    table = documents(*((i, " ".join(line)) for i, line in enumerate(lines)))
    found = line_dedup.without_repeated_lines(table, max_edits=max_edits).collect()
    assert {r.doc_id for r in found if not r.text} == gone
    assert 40 < len(gone) < len(lines) - 40


def test_only_short_tables_of_line_numbers_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", 10)
    lines = written(spark.range(100).withColumnRenamed("id", "line"))
    plans = [
        lines.join(line_dedup._lookup(lines.where(f"line < {n}")), "line", "left")._jdf.queryExecution().toString()
        for n in (10, 11)
    ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_tables_that_grow_with_the_corpus_are_not_broadcast(spark, documents):
    """Even if their files are small, or Spark takes them for small."""
    postings = spark.range(9).selectExpr("id AS fingerprint", "1 AS list", "id % 2 AS bytes")
    for joined in (
        line_dedup.without_repeated_lines(documents((1, some_text(1, 30)), (2, some_text(1, 30) + " more"))),
        simhash.near_pairs(postings, 2),
    ):
        plan = joined._jdf.queryExecution().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_benchmark_passages(spark, documents):
    item = some_text(8, 20)
    benchmark = spark.createDataFrame(
        [(1, item), (10, "Two words"), (2, None), (3, "")], "item_id long, text string"
    )
    table = documents((1, f"{some_text(9, 30)}, {item.upper()}!"), (2, some_text(10, 99)), (3, None), (4, "two-words"))
    found = {r.doc_id: r for r in decontaminate.scan_documents(table, benchmark).collect()}
    assert [found[i].n_hit for i in (1, 2, 3, 4)] == [20, 0, 0, 2]
    assert [found[i].items for i in (1, 4)] == [["1"], ["10"]]
    assert {r.doc_id for r in decontaminate.drop_contaminated(table, benchmark).collect()} == {2, 3}


def test_benchmark_in_blocks(spark, documents):
    items = [(str(i), some_text(100 + i, 5 * i)) for i in range(12)]
    benchmark = spark.createDataFrame([*items, (None, "no id"), ("x", None)], "item_id string, text string")
    assert len(decontaminate.benchmark_blocks(benchmark, 300)) > 3
    passages = [f"{items[i][1]} and {items[11 - i][1]} end" for i in range(12)]
    table = documents((None, passages[5]), (1, None), (1, ""), *((i, p) for i, p in enumerate([*passages, passages[3]])))
    whole, blocks = (
        sorted(map(str, decontaminate.scan_documents(table, benchmark, **options).collect()))
        for options in ({}, {"block_chars": 300})
    )
    assert whole == blocks and len(whole) == 16
    kept = decontaminate.drop_contaminated(table, benchmark, block_chars=300)
    assert kept.columns == table.columns
    assert sorted(map(str, kept.collect())) == sorted(
        map(str, decontaminate.drop_contaminated(table, benchmark).collect())
    )


def test_tokens_match_tiktoken_and_decode(documents, rows):
    import os

    import tiktoken

    ranks = byte_bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/{byte_bpe.RANK_FILE}")
    plain = tiktoken.Encoding(
        "plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    definition = byte_bpe.tokenizer_definition(ranks)
    texts = [*rows, (20, "  a \n b's 12é🙂 \x1c　日本  "), (21, "🙂🙂"), (22, "<|endoftext|>")]
    encoded = documents(*texts).withColumn("ids", byte_bpe.encoder(definition)("text"))
    encoded = encoded.withColumn("spans", byte_bpe.offsets(definition)("text", "ids"))
    for row in encoded.withColumn("back", byte_bpe.decoder(definition)("ids")).collect():
        assert list(row.ids) == plain.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")
        assert len(row.spans) == 2 * len(row.ids)
        assert not row.ids or (row.spans[0], row.spans[-1]) == (0, len(row.text))


def test_secrets():
    # Made-up credentials.
    text = 'é password = "abcdefghijkl" AKIAABCDEFGHIJKLMN 0123456789abcdef token=short'
    kinds = [(k, text[a:b]) for k, a, b in secrets.find_secrets(text)]
    assert [k for k, _ in kinds] == ["assign", "access", "hex"]
    assert kinds[0][1] == 'password = "abcdefghijkl' and secrets.find_secrets(None) == []
    random_text = "q9ZxT3vLr8WkP2mNc7YbH5dJs4GfA6uE"
    assert [k for k, *_ in secrets.find_secrets(f"see {random_text} now")] == ["random_base64"]
    assert secrets.find_secrets("see example" + random_text) == []
    assert secrets.find_secrets("Donaudampfschifffahrtsgesellschaft " * 3) == []


def test_secrets_beside_allowed_words():
    # Made-up credentials.
    secret = "q9ZxT3vLr8WkP2mNc7YbH5dJs4GfA6uE"
    for text in (f"/sample/{secret}", f"{secret}AAAAAAAAAA{secret[::-1]}"):
        found = [text[a:b] for _, a, b in secrets.find_secrets(text)]
        assert any(secret in f for f in found) and "AAAAAAAA" not in "".join(found)
    assert secrets.find_secrets("123e4567-e89b-12d3-a456-426614174000") == []


def test_secrets_joined_to_ids():
    # Made-up credentials.
    secret = "q9ZxT3vLr8WkP2mNc7YbH5dJs4GfA6uEw1Vt0KyX"
    for name in ("0123456789abcdef" * 2, "AKIAABCDEFGHIJKLMN"):
        text = f"{name}_{secret}"
        assert [text[a:b].strip("_") for _, a, b in secrets.find_secrets(text)] == [name, secret]


def test_secrets_of_one_case():
    # Made-up credentials.
    pick = random.Random(5)
    for kind, letters in (
        ("random_lower", "abcdefghijklmnopqrstuvwxyz0123456789"),
        ("random_base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ):
        texts = ["see " + "".join(pick.choices(letters, k=40)) for _ in range(300)]
        assert sum([k for k, *_ in secrets.find_secrets(t)][:1] == [kind] for t in texts) >= 290


def test_sliding_entropy_equals_direct_entropy():
    run = "".join(random.Random(1).choices("aaabbcdef0123", k=200))
    for threshold in (2.0, 2.8, 3.1):
        high = set()
        for i in range(len(run) - 19):
            shares = [c / 20 for c in Counter(run[i : i + 20]).values()]
            if -sum(p * np.log2(p) for p in shares) >= threshold - 1e-9:
                high |= set(range(i, i + 20))
        found = secrets.entropy_spans(run, 20, threshold)
        assert {i for a, b in found for i in range(a, b)} == high


def test_long_texts_are_scanned_in_proportion():
    # Made-up credentials.
    secret = "q9ZxT3vLr8WkP2mNc7YbH5dJs4GfA6uE"
    ids = "_".join(f"{i * 2**64 // 40_000:016x}" for i in range(40_000))
    for text in ("ab1" * 300_000, "Ab" * 500_000, ids):
        began = time.monotonic()
        found = secrets.find_secrets(f"{text} {secret}")
        assert ("random_base64", len(text) + 1, len(text) + 33) in found
        assert time.monotonic() - began < 20


def test_spans_inside_others():
    spans = secrets.joined([(5, 9), (1, 3), (8, 12), (12, 14)])
    assert spans == [(1, 3), (5, 12), (12, 14)]
    for a, b in itertools.combinations(range(16), 2):
        assert secrets.inside(spans, a, b) == any(s <= a and b <= e for s, e in spans)


def test_stop_words_only_where_a_list_exists(spark):
    polish = "Zielone drzewa szumią cicho nad rzeką gdy wieczorem wracamy polną drogą"
    salad = "green tree river evening road quiet lamp window bread stone cloud apple"
    table = spark.createDataFrame(
        [(1, polish, "pl"), (2, salad, "en"), (3, salad + " the", "en-GB"), (4, polish, None)],
        "doc_id long, text string, lang string",
    )
    assert {r.doc_id: r.kept for r in quality_rules.assess(table).collect()} == {1: True, 2: False, 3: True, 4: True}
    assert quality_rules.assess(table.drop("lang")).where("kept").count() == 4


def test_quality_rules(documents, rows):
    table = documents(*rows, (30, "a b c d e " * 5), (31, "x\nx\n\n#&x"))
    assert "Python" not in quality_rules.assess(table)._jdf.queryExecution().toString()
    for row in quality_rules.assess(table.withColumn("words", table.doc_id)).collect():
        text = next(t for i, t in [*rows, (30, "a b c d e " * 5), (31, "x\nx\n\n#&x")] if i == row.doc_id)
        if row.doc_id == 8:
            continue
        words = re.findall(r"\S+", text or "")
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(runs)
        repeated = {i + k for i, r in enumerate(runs) if counts[r] > 1 for k in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
        assert row.base_failed == (len(words) < 10 or 5 * len(repeated) > len(words))


def test_toxicity_on_held_out_texts(spark, documents):
    # Made-up labels: a text is toxic if it holds one of two made-up insults.
    insult = lambda i: " grobnik" if i % 10 == 0 else " flumpers" if i % 10 == 5 else ""
    table = documents(*((i, some_text(i, 50) + insult(i)) for i in range(600)), (9000, None))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.train(table, labels)
    scores = {r[0]: r[1] for r in table.select("doc_id", toxicity.toxicity(model, table)).collect()}
    right = [(scores[i] >= toxicity.THRESHOLD) == (i % 5 == 0) for i in range(400, 600)]
    assert sum(right) >= 190 and scores[9000] < toxicity.THRESHOLD
    empty = toxicity.train(table, labels.limit(0))
    assert table.where(toxicity.toxicity(empty, table) >= toxicity.THRESHOLD).isEmpty()


def test_words_that_are_toxic_only_together():
    # Made-up labels. Words 1 and 2 are common in clean texts but never meet there; words 90 to 94 are insults.
    random_words = np.random.default_rng(4)
    texts, labels = [], []
    for i in range(10_000):
        own = set((10 + np.flatnonzero(random_words.random(60) < 0.2)).tolist())
        own |= {1, 2} if i < 40 else {1} if i % 5 == 0 else {2} if i % 5 == 1 else set()
        own |= {90 + i % 7} if i >= 40 and i % 8 == 0 and i % 7 < 5 else set()
        texts.append(np.array(sorted(own), np.int32))
        labels.append(int(i < 40 or max(own) >= 90))
    single = toxicity.associated(texts, np.array(labels), 128)
    assert not single[[1, 2]].any() and single[90:95].all()
    assert np.flatnonzero(toxicity.paired(texts, np.array(labels), 128, single)).tolist() == [1, 2]
    model = toxicity.fit(texts, np.array(labels), 128)
    score = lambda *terms: toxicity._sigmoid(toxicity._logits(model, np.array(terms), np.array([0]))[0][0])
    assert score(1, 2) > toxicity.THRESHOLD > max(score(1), score(2)) and score(91) > toxicity.THRESHOLD


def test_archives_return_pages(spark, tmp_path):
    rows = [(3, "http://a/é x", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", ""), (None, "v", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    warc.write_pages(pages, folder)
    records = warc.read_archives(spark, folder)
    found = {r.record_id: r for r in records.collect()}
    assert bytes(found["urn:page:1"].payload).decode() == "<p>é</p>"
    assert found["urn:page:3"].refers_to == "urn:page:1" and found["urn:page:3"].payload is None
    assert found["urn:page:5"].refers_to == "urn:page:2" and found["urn:page:3"].payload_length == 9
    assert records.where("record_type = 'revisit'").count() == 2
    assert warc.read_archives(spark, folder, payload=False).where("payload IS NOT NULL").isEmpty()


def test_archives_of_an_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_pages(pages, f"file://{tmp_path}/none")
    assert warc.read_archives(spark, f"file://{tmp_path}/none").isEmpty()


def test_unwanted_payloads_are_jumped_over():
    big = random.Random(2).randbytes(3_000_000)
    records = [warc.record(f"r{i}", kind, big, "d", len(big)) for i, kind in enumerate(["response", "other", "response"])]
    archive = b"".join(map(warc.gzip_member, records))

    class Counted(io.BytesIO):
        count = 0

        def read(self, size=-1):
            data = super().read(size)
            self.count += len(data)
            return data

    file = Counted(archive)
    found = list(warc.read_members(file, {"record_type": {"other"}}))
    assert [(r[0], r[-1]) for r in found] == [("r1", big)] and file.count < 4_000_000
    # Members of other writers don't tell their length.
    mixed = archive + b"".join(map(gzip.compress, records))
    assert [r[0] for r in warc.read_members(io.BytesIO(mixed), {})] == ["r0", "r1", "r2"] * 2
    assert [r[0] for r in warc.read_records(io.BytesIO(b"".join(records)), {"record_id": {"r2"}})] == ["r2"]


def test_odd_arguments_and_schemas(spark):
    # Made-up tool calls.
    schemas = {
        "any": "true",
        "none": "false",
        "wrong_type": '{"type": "text"}',
        "no_schema": "[1",
        "number": '{"additionalProperties": {"type": "number"}}',
    }
    given = {
        "half": ("any", '{"a": "\\ud83d"}', []),
        "deep": ("any", "[" * 100_000 + "]" * 100_000, ["arguments are nested too deeply"]),
        "refused": ("none", "{}", ["$: not allowed"]),
        "wrong_type": ("wrong_type", "{}", ["schema can't be used"]),
        "no_schema": ("no_schema", "{}", ["schema can't be used"]),
        "nan": ("any", '{"a": NaN}', ["arguments are not JSON"]),
        "huge": ("any", '{"a": 1e999}', ["arguments are not JSON"]),
        "more": ("number", '{"a": "1", "b": 2.5}', ["$.a: not number"]),
    }
    calls = spark.createDataFrame(
        [(1, i, 1, name, arguments, None) for i, (name, arguments, _) in given.items()],
        "conv_id long, call_id string, turn int, name string, arguments string, parent_id string",
    )
    results = calls.select("conv_id", "call_id", F.lit("done").alias("content"))
    tools = spark.createDataFrame([*schemas.items()], "name string, schema string")
    found = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, tools).collect()}
    assert {i: list(r.errors) for i, r in found.items()} == {i: errors for i, (*_, errors) in given.items()}
    assert json.loads(found["half"].message)["arguments"] == {"a": "\ud83d"}
    assert json.loads(found["deep"].message)["arguments"] == given["deep"][1]
    none = tool_calls.link_tool_calls(calls.limit(0), results.limit(0), tools.limit(0))
    assert none.isEmpty()


def test_tool_calls(spark):
    # Made-up tool calls.
    calls = spark.createDataFrame(
        [
            (1, "c", 3, "add", '{"b": 1, "a": 2}', "b"),
            (1, "b", 2, "add", '{"a": "x"}', "a"),
            (1, "a", 1, "add", "{", None),
            (2, "x", 1, "other", "{}", "y"),
            (2, "y", 1, "add", '{"a": 1}', "x"),
        ],
        "conv_id long, call_id string, turn int, name string, arguments string, parent_id string",
    )
    results = spark.createDataFrame([(1, "c", "3")], "conv_id long, call_id string, content string")
    schema = '{"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}'
    tools = spark.createDataFrame([("add", schema)], "name string, schema string")
    found = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, tools).collect()}
    assert {k: r.depth for k, r in found.items()} == {"a": 0, "b": 1, "c": 2, "x": None, "y": None}
    assert found["c"].message == '{"arguments":{"a":2,"b":1},"id":"c","name":"add","result":"3"}'
    assert list(found["c"].errors) == [] and found["b"].errors[0] == "$.a: not integer"
    assert found["a"].errors[0] == "arguments are not JSON" and found["x"].errors[0] == "unknown tool"


def test_chats_lose_no_turn(spark):
    # Made-up tool calls and chat turns.
    calls = spark.createDataFrame(
        [(1, "a", 1, "add", "{}", None), (1, None, 2, "add", "{}", None), (1, None, 3, "add", "{}", None)],
        "conv_id long, call_id string, turn int, name string, arguments string, parent_id string",
    )
    results = spark.createDataFrame(
        [(1, "a", "3"), (1, "gone", "4"), (1, None, "5")], "conv_id long, call_id string, content string"
    )
    tools = spark.createDataFrame([("add", "{}")], "name string, schema string")
    others = spark.createDataFrame([(1, 0, "user", "hi")], "conv_id long, turn int, role string, content string")
    found = tool_calls.link_tool_calls(calls, results, tools, others).collect()
    assert sorted((r.call_id or "", r.turn or 0, list(r.errors)) for r in found) == [
        ("", 0, []),
        ("", 0, ["no id", "no call"]),
        ("", 2, ["no id", "no result"]),
        ("", 3, ["no id", "no result"]),
        ("a", 1, []),
        ("gone", 0, ["no call"]),
    ]
    assert '{"content":"hi","role":"user"}' in [r.message for r in found]


def test_empty_tables(spark, documents):
    none = documents((1, "a")).limit(0)
    assert substring_dedup.remove_repeated_passages(none).isEmpty()
    assert simhash.keep_one(none).isEmpty()
    assert line_dedup.without_repeated_lines(none).isEmpty()
    assert quality_rules.assess(none).isEmpty()
