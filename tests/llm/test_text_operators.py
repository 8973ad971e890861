"""Each text operator against a plain version, a round trip or held-out labels, on small made-up rows and odd tables."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import defaultdict
from html import unescape

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortflow.llm import (
    byte_bpe,
    disclosure,
    html_template,
    imatch,
    line_dedup,
    line_quality,
    queries,
    shard_shuffle,
    simhash_tiles,
    source_mix,
    token_blocks,
)
from cohortflow.llm.common import WHITE_SPACE, tokenizer_file
from cohortflow.llm.components import connected_components

from ..test_plans import plan_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, _row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows():
    """Made-up documents: nulls, ties, repeated rows, shared lines, near copies, personal data, a long text."""
    r = random.Random(11)
    words = ["red", "Blue", "grün", "été", "tree,", "house.", "RIVER", "стол", "a", "of", "x1", "😀"]
    shared = "This line is found in many documents"
    out = [(None, None, None, None, None, "s", "r"), (1, "", "en", "a", 0, "s", "r"), (2, None, "en", None, 0, None, None),
           (3, " \t\n ", "en", "b", 4, "s", "r"), (4, "word " * 20_000, "en", "a", 0, "s", "r")]
    for i in range(5, 120):
        lines = [" ".join(r.choice(words) + str(r.randrange(40)) for _ in range(r.randrange(1, 30))) for _ in range(4)]
        text = "\n".join([*lines, f"  {shared.upper() if i % 2 else shared}\t"] if i % 4 == 0 else lines)
        out.append((i, text, "en", r.choice(["a", "a", "b", "c", None]), len(text), "s", "r"))
    long = " ".join(f"w{i}" for i in range(900))
    out += [(200 + i, long.replace(f"w{i * 7}", "changed"), "en", "c", 0, "s", "r") for i in range(12)]
    return out + [out[9], out[9], (None, "no id but text", "en", "a", 0, "s", "r")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, x) for x in range(101, 140)] + [(7, 7), (50, 49)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100), 50: 49, 49: 49}


def test_repeated_words_counts_each_word_of_a_repeated_window_once():
    r = random.Random(2)
    for _ in range(300):
        words = [r.choice("ab") for _ in range(r.randrange(25))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        assert line_quality.repeated_words(words) == len(inside)


def test_viterbi_finds_the_best_labelling():
    r = np.random.default_rng(3)
    for _ in range(50):
        model = line_quality.LineField(r.normal(size=line_quality.N_FEATURES), r.normal(size=(2, 2)))
        x = r.normal(size=(r.integers(1, 8), line_quality.N_FEATURES))

        def score(y):
            return sum(s for s, c in zip(x @ model.emit, y) if c) + sum(model.move[a, b] for a, b in zip(y, y[1:]))

        every = [[k >> i & 1 for i in range(len(x))] for k in range(1 << len(x))]
        assert score(model.decode(x).tolist()) == pytest.approx(max(map(score, every)))


def test_gradient_is_that_of_the_likelihood():
    r = np.random.default_rng(4)
    x, y = r.normal(size=(5, line_quality.N_FEATURES)), np.array([1, 0, 0, 1, 1])
    emit, move = r.normal(size=line_quality.N_FEATURES), r.normal(size=(2, 2))

    def likelihood(emit, move):
        def score(y):
            return sum(s for s, c in zip(x @ emit, y) if c) + sum(move[a, b] for a, b in zip(y, y[1:]))

        return score(y) - np.log(sum(np.exp(score([k >> i & 1 for i in range(5)])) for k in range(32)))

    ge, gm = line_quality._gradient(line_quality.LineField(emit, move), [x], [y])
    step = np.eye(line_quality.N_FEATURES)[2] * 1e-5
    assert 5 * ge[2] == pytest.approx((likelihood(emit + step, move) - likelihood(emit - step, move)) / 2e-5, rel=1e-4)
    step = np.array([[0, 1e-5], [0, 0]])
    assert 5 * gm[0, 1] == pytest.approx((likelihood(emit, move + step) - likelihood(emit, move - step)) / 2e-5, rel=1e-4)


def test_quality_on_held_out_labels(spark, sf_dir):
    folder = sf_dir.replace("sf0.01", "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    train = F.col("doc_id") % 2 == 0
    model = line_quality.fit_line_field(docs.where(train), labels.where(train))
    found = line_quality.line_quality(docs.where(~train), model).join(labels, "doc_id").where("not base_failed")
    right = found.groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).collect()
    assert all(share > 0.97 for _, share in right), right


def test_quality_of_odd_rows(docs, none):
    model = line_quality.LineField(np.eye(1, line_quality.N_FEATURES)[0])
    found = line_quality.line_quality(docs, model).collect()
    assert len(found) == docs.count() and line_quality.line_quality(none, model).count() == 0
    for row in found:
        words = WORD.findall(row.text or "")
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.kept == (not row.base_failed)


def test_hypergeometric_draws_agree_with_numpy(monkeypatch):
    rng = np.random.default_rng(5)
    want = rng.hypergeometric(300, 700, 200, 4000)
    monkeypatch.setattr(shard_shuffle, "_NUMPY_LIMIT", 0)
    got = np.array([shard_shuffle.draw(rng, 300, 700, 200) for _ in range(4000)])
    assert got.mean() == pytest.approx(want.mean(), abs=0.4) and got.std() == pytest.approx(want.std(), rel=0.1)
    assert shard_shuffle.split(rng, np.array([5, 0, 9]), 14).tolist() == [5, 0, 9]


def test_matrix_rows_add_up():
    starts, blocks = np.array([0, 5, 5, 40, 61]), np.array([20, 20, 21])
    matrix = np.array([shard_shuffle.partition_counts(starts, blocks, p, 1) for p in range(4)])
    assert matrix.sum(axis=0).tolist() == blocks.tolist() and matrix.sum(axis=1).tolist() == np.diff(starts).tolist()


def test_shards_have_exact_sizes_and_gapless_slots(docs, none):
    found = shard_shuffle.shuffle_into_shards(docs, shards=4, rows_per_block=10)
    places = defaultdict(list)
    for row in found.collect():
        places[row.shard].append(row.slot)
    sizes = [len(places[s]) for s in range(4)]
    assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert found.drop("shard", "slot").exceptAll(docs.drop("shard")).count() == 0
    assert shard_shuffle.shuffle_into_shards(none).count() == 0


def test_pivot_keeps_the_sum_and_the_expectation():
    rng, size = np.random.default_rng(6), [3, 5, 0, 8, 2, 7]
    begin, total = [0.3, 0.6, 0.5, 0.25, 0.9, 0.4], np.zeros(6)
    for _ in range(4000):
        share = begin.copy()
        left = source_mix.pivot(share, size, rng.random(6).tolist())
        assert np.dot(share, size) == pytest.approx(np.dot(begin, size))
        assert all(s in (0.0, 1.0) for i, s in enumerate(share) if i != left)
        total += share
    assert (abs(total / 4000 - begin) < 0.04).all()


def test_mix_meets_its_targets(docs, none):
    found = source_mix.mix_sources(docs, group_rows=5).collect()
    assert len(found) == docs.count() and source_mix.mix_sources(none).count() == 0
    by = defaultdict(list)
    for row in found:
        assert row.copies in (0, 1, 2) and row["size"] == len(WORD.findall(row.text or ""))
        by[row.source].append(row)
    sizes = {s: sum(r["size"] for r in own) for s, own in by.items()}
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [3, 1, 2, 3]))
    full, want = set(), {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        want = {s: 2 * sizes[s] if s in full else left * weights[s] / sum(weights[x] for x in sizes if x not in full) for s in sizes}
        over = {s for s in sizes if s not in full and want[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for source, own in by.items():
        assert own[0].target == pytest.approx(want[source]) and own[0].source_size == sizes[source]
        assert abs(sum(r.copies * r["size"] for r in own) - want[source]) <= max(r["size"] for r in own)
    again = source_mix.mix_sources(docs.repartition(5), group_rows=5).collect()
    assert sorted((str(r.doc_id), r.copies) for r in again) == sorted((str(r.doc_id), r.copies) for r in found)


def plain_simhash(text):
    words = [w.translate(LOWER) for w in WORD.findall(text or "")]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(docs, none, monkeypatch):
    for tile in (4096, 4):  # few large tiles, then many small ones
        monkeypatch.setattr(simhash_tiles, "TILE", tile)
        found = simhash_tiles.near_duplicates(docs).collect()
        marks = {(r.doc_id, r.text): plain_simhash(r.text) for r in docs.collect()}
        values = sorted(set(marks.values()))
        root = {v: v for v in values}
        for _ in values:
            for v in values:
                root[v] = min(root[w] for w in values if bin(v ^ w).count("1") <= 4)
        least = defaultdict(list)
        for (doc, _), v in marks.items():
            least[root[v]].append(doc)
        name = {v: min((d for d in least[root[v]] if d is not None), default=None) for v in values}
        assert sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in found) == sorted(
            (str(r.doc_id), plain_simhash(r.text), str(name[plain_simhash(r.text)])) for r in docs.collect()
        )
    kept = simhash_tiles.drop_near_duplicates(docs)
    assert kept.count() == len(set(root.values())) and kept.columns == docs.columns
    assert simhash_tiles.near_duplicates(none).count() == 0


def test_next_row_and_fingerprints(docs, none):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).drop("_row")
    lexicon = imatch.fit_lexicon(unique, low=0.01, high=0.5)
    found = imatch.with_next(imatch.add_fingerprint(unique, lexicon), "text", "fingerprint", rows_per_part=7).collect()
    order = sorted(found, key=lambda r: r.doc_id)
    assert [r.next_text for r in order] == [r.text for r in order[1:] + order[:1]]
    assert [r.next_fingerprint for r in order] == [r.fingerprint for r in order[1:] + order[:1]]
    assert imatch.fingerprint("Tree, house", lexicon) == imatch.fingerprint("house tree", lexicon)
    assert imatch.with_next(imatch.add_fingerprint(none, imatch.fit_lexicon(none)), "text").count() == 0


def test_half_edited_texts_are_likelier_than_the_next(spark, sf_dir):
    found = queries.edited_likeness(spark, sf_dir).agg(F.avg("near_edited"), F.avg("near_next"), F.max("near_edited")).first()
    assert found[0] > 20 * found[1] and found[2] <= 1


def test_document_frequencies_are_exact(docs):
    want = defaultdict(int)
    for row in docs.collect():
        for term in imatch.terms(row.text or "").tolist():
            want[term] += 1
    assert {r.term % 2**64: r.n for r in imatch.document_frequencies(docs).collect()} == dict(want)


@pytest.mark.parametrize("batches", [1, 5])
def test_shared_lines_stay_once(docs, none, batches):
    holders = defaultdict(set)

    def key(line):
        return line.strip(WHITE_SPACE).translate(LOWER)

    for row in docs.collect():
        for line in (row.text or "").split("\n"):
            holders[key(line)].add(-1 if row.doc_id is None else row.doc_id)
    dropped = 0
    for row in line_dedup.drop_shared_lines(docs.withColumn("old", F.col("text")), batches=batches).collect():
        lines = (row.old or "").split("\n")
        own = -1 if row.doc_id is None else row.doc_id
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == own]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        dropped += row.n_dropped
    assert dropped > 20 and line_dedup.drop_shared_lines(none).count() == 0


def test_runs_of_lines_are_merged_by_level_and_joined_where_they_lie(spark):
    lines = [(f"{i % 40}".encode(), i) for i in range(400)]
    index = line_dedup.LineIndex(min_docs=3, fan_in=2)
    for start in range(0, 400, 80):
        index.add(spark.createDataFrame(lines[start : start + 80], "key binary, doc_id long"))
    assert [len(level) for level in index.levels] == [1, 0, 1]
    assert sorted((int(r.key), r.last) for r in index.lines().collect()) == [(k, 360 + k) for k in range(40)]
    run = index.levels[2][0].buckets
    joined = spark.range(9).select(F.encode(F.col("id").cast("string"), "utf-8").alias("key")).join(run.hint("merge"), "key", "left_anti")
    assert joined.count() == 0 and joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def test_encoding_equals_the_reference_tokenizer(docs, none):
    table = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    tokenizer = byte_bpe._tokenizer(table)
    assert sorted(map(tokenizer.hash.slot, tokenizer.ranks)) == list(range(len(tokenizer.ranks)))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={})
    r, parts = random.Random(7), [*"ab cd'st\n\r\t\x0b\x1c\x85\xa0 ²½Ⅷ१éß中😀_-", "'ll", "  ", "<|endoftext|>"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(15))) for _ in range(3000)] + ["ab" * 50_000]
    assert all(list(memoryview(tokenizer.encode(t)).cast("I")) == library.encode_ordinary(t) for t in texts)
    found = byte_bpe.decode(byte_bpe.encode(docs, table), table).collect()
    assert all(bytes(row.decoded).decode() == (row.text or "") for row in found) and len(found) == docs.count()
    assert byte_bpe.encode(none, table).count() == 0


def test_pairs_are_replaced_without_loss():
    r = np.random.default_rng(8)
    for n, kinds in ((0, 1), (1, 1), (500, 1), (5000, 3), (60_000, 90)):
        ids = r.integers(0, kinds, n).astype(np.int32)
        ids[r.random(n) < 0.01] = -1
        symbols, rules = token_blocks.repair(ids, 100)
        lengths = token_blocks.rule_lengths(rules, 100)
        assert (token_blocks.expand(symbols, rules, lengths, 100).view(np.int32) == ids).all()
        assert n < 5000 or len(symbols) + 2 * len(rules) < n


def test_ids_of_words_are_those_of_the_whole_text(monkeypatch):
    monkeypatch.setattr(token_blocks, "REMEMBERED", 200)
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_blocks.WordEncoder(f.read())
    r, parts = random.Random(12), [*"ab'é中😀Ġ_-1²\n\t\x1c\x85\xa0", " ", " ", " ", "'s", "ing", "<|endoftext|>"]
    for _ in range(60):
        texts = ["".join(r.choice(parts) for _ in range(r.randrange(12))) for _ in range(50)]
        want = [encoder.library.encode(t, add_special_tokens=False).ids for t in texts]
        assert [list(memoryview(ids).cast("i")) for ids in encoder.encode(texts)] == want


def test_known_words_of_paragraphs_are_not_encoded_again():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_blocks.WordEncoder(f.read())
    ids, seen = encoder._ids, []
    encoder.encode(["Some words.\n\nOther words, then\nmore."])
    encoder._ids = lambda texts: seen.extend(texts) or ids(texts)
    text = "Some words, then words.\n\nOther words.\nmore."
    assert encoder.encode([text]) == ids([text]) and seen == ["Some"]
    assert encoder.encode([]) == [] and encoder.encode([""]) == [b""]
    r, parts = random.Random(13), ["Word", "État", "же", "λόγος", "naïve", "ſß", "3", ".", ",", "?!", "'s", "\n", "\n", " ", " ", " ", "\r"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(30))) for _ in range(3000)]
    assert encoder.encode(texts) == ids(texts)


def test_unlike_texts_with_one_id_are_both_kept(spark):
    """Made-up texts: an id that a page had before and after a rewrite, and near copies of each version."""
    r = random.Random(12)
    texts = [" ".join("".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(300)) for _ in range(2)]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[0] + " end"), (3, texts[1] + " end")]
    kept = simhash_tiles.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), radius=6).collect()
    assert sorted((x.doc_id, x.text) for x in kept) == sorted(rows[:2])


def test_dropped_lines_are_counted_alike_without_ansi_rules(spark, docs):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert {r.n_dropped for r in line_dedup.drop_shared_lines(docs).collect()} == {0, 1}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_token_files_give_back_the_ids(spark, docs, none, scratch):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    for number, table in enumerate((docs, none)):
        path = f"{scratch}/tokens{number}"
        token_blocks.write_token_blocks(table, definition, path, end_id=2)
        found = sorted(token_blocks.read_token_blocks(spark, path).collect(), key=lambda r: r.start)
        want = sorted((r.doc_id is not None, r.doc_id or 0, tuple(library.encode(r.text or "", add_special_tokens=False).ids) + (2,))
                      for r in table.collect())
        got = [(r.doc_id is not None, r.doc_id or 0, tuple(memoryview(r.ids).cast("I"))) for r in found]
        assert sorted(got) == want and [g[:2] for g in got] == [w[:2] for w in want]
        assert [r.start for r in found] == np.cumsum([0] + [len(g[2]) for g in got])[:-1].tolist()
        some = {1, 4, 9, 77, 205, 10**12}
        wanted = spark.createDataFrame([(i,) for i in [*some, 4, None]], "doc_id long")
        alone = token_blocks.read_documents(spark, path, wanted).collect()
        assert sorted((r.doc_id, bytes(r.ids)) for r in alone) == sorted((r.doc_id, bytes(r.ids)) for r in found if r.doc_id in some)


def test_a_document_is_spelled_by_its_own_symbols_alone():
    ids = np.array([1, 2, 3, 4] * 40 + [-1] + [5, 1, 2, 3, 4, 6] * 30 + [-1], dtype=np.int32)
    symbols, rules = token_blocks.repair(ids, 100)
    first = int(np.flatnonzero(symbols == -1)[0])
    assert len(symbols) < len(ids) // 4
    assert token_blocks.spell(symbols[first + 1 : -1], rules, 100).tolist() == [5, 1, 2, 3, 4, 6] * 30
    assert token_blocks.spell(symbols[:0], rules, 100).tolist() == []


def test_main_text_of_templates():
    """Made-up pages of one site without an article element."""
    page = ("<html><head><title>T</title></head><body><div class='menu'><a href=/>Home</a></div><div id=c><p>{}</p><p>More &amp;\n more"
            "</div><div><a href=/x>One</a> <a href=/y>Two</a></div><div class='comments'><p>nice!</p></div><div>All rights</div></body>")
    texts = html_template.main_texts([page.format(f"Story {i} <b>begins</b>") for i in range(4)])
    assert texts == [f"Story {i} begins\nMore & more" for i in range(4)]
    assert html_template.main_texts(["", "plain", "<p", "<p>a<p>b"]) == ["", "plain", "", "a\nb"]


def test_texts_that_a_site_repeats_in_its_articles_are_template():
    """Made-up pages with notices under neutral names: in each page, repeated, in some pages, and without an element."""
    notice, offer = "<div class='k7'><p>Read it in our app</div>", "<div class='k8'><p>Offer {}</div>"

    def page(i):
        body = "".join(f"<p>Part {j} of story {i} goes on{offer.format(j % 2) if j < i % 4 else ''}" for j in range(4))
        return f"<body><article><h1>Story {i}</h1>{notice}{body}<p class='k9'>Thanks for reading</article><p>End</body>"

    want = ["\n".join([f"Story {i}", *(f"Part {j} of story {i} goes on" for j in range(4))]) for i in range(12)]
    assert html_template.main_texts([page(i) for i in range(12)]) == want
    copies = html_template.main_texts([page(1)] * 5)
    assert len(set(copies)) == 1 and want[1].split("\n")[1] in copies[0]


def test_headings_and_lists_that_articles_share_stay(spark):
    """Made-up recipes of one site, read in one task or many."""
    common = ["Salt", "Sugar", "Flour", "Butter"]

    def page(i):
        parts = "".join(f"<li>{x}</li>" for x in common[: 1 + i % 4])
        return (f"<body><div class='menu'><a href=/>Home</a></div><article><h1>Cake {i}</h1><h2>Ingredients</h2><ul>{parts}</ul><h2>Method</h2>"
                f"<p>Stir {i} times.</p><p>Bake until golden.</p><p>Serves {i} people.</p></article></body>")

    want = {i: "\n".join([f"Cake {i}", "Ingredients", *common[: 1 + i % 4], "Method", f"Stir {i} times.", "Bake until golden.", f"Serves {i} people."])
            for i in range(16)}
    pages = spark.createDataFrame([(i, f"http://cakes.example/{i}", page(i)) for i in want], "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (1, 8, 16):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert {r.page_id: r.text for r in html_template.extract_main_text(pages).collect()} == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("layout", [
    "<div class='layout with-sidebar'><article><h1>{0}</h1><p>{1}</article><div class='sidebar'><p>Box {0}</div></div>",
    "<form><nav><a href=/>Home</a></nav><main><h1>{0}</h1><p>{1}</main></form>",
    "<form><div class='k1'><h1>{0}</h1><p>{1}</div><footer>Seen {0}</footer></form>",
    "<div class='post-title'>{0}</div><div class='k2'><p>{1}</div><div class='comments'><p>Me too, {0}</div>",
    "<article><h1>{0}</h1><p>{1}</article><div class='comments'><article class='comment'><p>{1} {1}</article></div>",
])
def test_articles_are_found_in_any_layout(layout):
    """Made-up pages, several of a site and one alone."""
    pairs = [(f"Story {i}", f"It was {i} o'clock when the story began, and nobody knew") for i in range(5)]
    pages = [f"<html><body>{layout.format(*p)}</body></html>" for p in pairs]
    assert html_template.main_texts(pages) == ["\n".join(p) for p in pairs]
    assert html_template.main_texts(pages[:1]) == ["\n".join(pairs[0])]


def test_deeply_nested_pages_take_linear_memory():
    """A made-up page whose elements are never closed."""
    page = "<article>" + "<div class='column'><p>word</span></section>" * 20_000
    tracemalloc.start()
    (text,) = html_template.main_texts([page])
    assert text == "\n".join(["word"] * 20_000) and tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_main_text_is_the_whole_article(spark, sf_dir, size):
    pages = spark.read.parquet(f"{sf_dir.replace('sf0.01', size)}/pages.parquet")
    want = []
    for row in pages.collect():
        found = re.search(r"<article>(.*?)(?:</article>|$)", row.html or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", found[1]) if found else []
        texts = [" ".join(unescape(re.sub(r"<[^>]*>", "", b.replace("<br>", " "))).split()) for b in blocks]
        want.append((str(row.page_id), "\n".join(filter(None, texts))))
    assert sorted((str(r.page_id), r.text) for r in html_template.extract_main_text(pages).collect()) == sorted(want)


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    luhn = sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return {"email": True, "ip": kind != "ip" or max(map(int, value.split("."))) <= 255,
            "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_equals_the_plain_patterns(spark):
    """Made-up texts from pieces of made-up addresses and numbers."""
    r = random.Random(9)
    parts = ["a", "é", ".", "@", "1", "25", "-", " ", "+", "4111 1111 1111 1111", "b.c", "😀", "+1 (555) 010-9999", "10.0.0.1", "x@y.z", "\n"]
    texts = [(i, "".join(r.choice(parts) for _ in range(r.randrange(25)))) for i in range(1500)] + [(None, None), (1, "1" * 50_000)]
    for row in disclosure.with_entities(spark.createDataFrame(texts, "doc_id long, text string")).collect():
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, row.text or "") if passes(k, m[0])]
        assert [(e.kind, e.start, e.end) for e in row.entities] == want


def test_offsets_in_a_very_long_text_take_linear_time(spark):
    """A made-up text of 300,000 words with a made-up address at its end."""
    text = "é word " * 150_000 + "bob@x.example"
    row = spark.createDataFrame([(text,)], "text string").select(
        disclosure.located(F.col("text"), r"\p{L}{3,}+").alias("words"), disclosure.located(F.col("text"), "@").alias("at")
    ).first()
    assert [(w.start, w.end) for w in row.words[:-2]] == [(7 * i + 2, 7 * i + 6) for i in range(150_000)]
    assert [w.start for w in row["at"]] == [text.index("@")]


def test_words_that_occur_only_with_an_entity_disclose_it(spark, none):
    """A made-up name always near a made-up address, in different sentences; copies of one text are no evidence."""
    near = [(i, f"hello {w} Zorblat writes from bob@x.example about {w} things") for i, w in enumerate("red blue green black".split())]
    copies = [(10 + i, "the Quixnor team answers at eve@x.example today") for i in range(9)]
    other = [(30 + i, "hello nothing writes from here about things today the team answers") for i in range(60)]
    docs = spark.createDataFrame(near + copies + other, "doc_id long, text string")
    found = disclosure.find_disclosures(docs)
    words = {(r.doc_id, w.value) for r in found.collect() for w in r.disclosing}
    assert words == {(i, "zorblat") for i in range(4)}
    assert disclosure.sanitise(found).where("doc_id = 0").first().text == "hello red [word] writes from [email] about red things"
    assert disclosure.find_disclosures(none).count() == 0


def test_names_disclose_entities_anywhere_in_a_document(spark):
    """Made-up letters: a name in the title, a number in the footer; and a team whose addresses share only their domain."""
    r = random.Random(5)

    def filler(n):
        return " ".join("".join(r.choice("abcdefgh") for _ in range(3)) for _ in range(n))

    far = [(i, f"Zorblat {filler(60)} or Zorblat {filler(60)} +1 (555) 010-9999") for i in range(4)]
    rare = [(10 + i, f"Quixnor {filler(60)} u{i}@team.example") for i in range(4)]
    body = filler(150)
    copies = [(20 + i, f"Vextrim {body} {filler(1)} eve@else.example") for i in range(6)]
    other = [(40 + i, filler(80)) for i in range(80)]
    found = disclosure.find_disclosures(spark.createDataFrame(far + rare + copies + other, "doc_id long, text string"))
    words = {(row.doc_id, w.value, w.start) for row in found.collect() for w in row.disclosing if len(w.value) > 3}
    assert words == {(i, "zorblat", m.start()) for i, t in far for m in re.finditer("Zorblat", t)} | {(i, "quixnor", 0) for i, _ in rare}
    assert "Zorblat" not in disclosure.sanitise(found).where("doc_id = 0").first().text


def test_words_are_counted_once_for_each_group_of_copies(spark, docs):
    """Null, empty and repeated texts count as well."""
    groups = disclosure.copy_groups(docs)
    counts, total = disclosure.words_of_texts(docs, groups)
    group_of = {r.node: r.group for r in groups.collect()}
    held = defaultdict(set)
    nodes = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"), F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    members = nodes.select("node", F.explode(F.array_distinct(F.split("text", r"[^\p{L}]+"))).alias("word")).select("node", F.xxhash64("word").alias("word"))
    for r in members.collect():
        held[r.word].add(group_of.get(r.node, r.node))
    assert len(group_of) > 10 and {r["__word"]: r.n_word for r in counts.collect()} == {w: len(g) for w, g in held.items()}
    assert total == len({group_of.get(r.node, r.node) for r in nodes.collect()})


def test_near_copies_are_met_by_hashes_alone(spark):
    """Texts that share a band with its first text and agree in eight hashes; rows exchanged by band hold no hashes of shingles but the first text's."""
    first = list(range(12))
    texts = spark.createDataFrame([(5, first), (-3, first[:8] + [90] * 4), (7, first[:7] + [91] * 5), (9, [92] * 12), (None, None)], "node long, least array<int>")
    pairs = disclosure.near_copies(texts)
    assert {tuple(r) for r in pairs.collect()} == {(5, -3)}
    inputs = re.findall(r"\) Exchange\s*\nInput \[\d+\]: ([^\n]*)\nArguments: hashpartitioning\(band", plan_of(pairs))
    assert inputs and not any(re.search(r"\bleast#", columns) for columns in inputs)


def test_queries_and_stages_run_on_odd_tables(spark, odd_dir):
    import corpus_pipeline

    n = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    for query in (queries.quality_verdicts, queries.shard_places, queries.mix_shares, queries.duplicate_groups,
                  queries.shared_line_removal, queries.bpe_round_trip, queries.token_file_index, queries.personal_data_spans):
        assert query(spark, odd_dir).count() == n, query.__name__
    out = corpus_pipeline.run(spark, odd_dir)
    assert 0 < out.count() <= 2 * n
    row = out.where("n_tokens > 0").first()
    assert len(row.ids) == 4 * row.n_tokens


def test_stages_keep_columns_named_like_their_own(spark, docs, none, sf_dir):
    import corpus_pipeline

    extra = ["n_words", "kept", "size", "copies", "n_lines", "fingerprint", "component_id", "__k1", "__others", "target", "ids"]
    for name, stage in corpus_pipeline.STAGES:
        rows = docs.where("doc_id is null or doc_id < 100").withColumns({c: F.concat(F.lit(c), "doc_id") for c in extra})
        found, empty = stage(spark, rows, sf_dir), stage(spark, none, sf_dir)
        assert empty.count() == 0, name
        if name == "encoding":
            assert found.count() == rows.count()
            continue
        assert found.columns == rows.columns and empty.columns == none.columns, name
        kept = found.collect()
        assert kept, name
        for row in kept:
            assert [row[c] for c in extra] == [None if row.doc_id is None else f"{c}{row.doc_id}" for c in extra], name


def test_digests_of_queries(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    for row in queries.shard_places(spark, sf_dir).collect():
        data = texts[row.doc_id].encode()
        assert (row["size"], row.text_crc32) == (len(data) + 1, zlib.crc32(data))
    for row in queries.bpe_round_trip(spark, sf_dir).collect():
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_tokenizer_folder_is_an_argument():
    assert tokenizer_file("x", "/folder") == os.path.join("/folder", "x")
