"""Text preparation on small made-up rows: nulls, empty and long texts, ties, repeats, empty tables, clashing columns."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from craftmart.llm import arrays, chat, components, exact, mixing, near, pieces, quality, shards, sketch, tokenfile
from craftmart.sources import tables

WORDS = [f"w{i}" for i in range(400)]
ROWS = [(1, "a b"), (2, "a  b"), (3, None), (4, ""), (5, " ".join(WORDS)), (6, " ".join(WORDS[:-2] + ["x", "y"])), (7, "z" * 5000), (8, "a\tb")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "s", i) for i, t in ROWS], "doc_id long, text string, shard string, digest long")


def test_exact_groups(docs):
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact.duplicate_groups(docs, k=1).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 8: (1, 3), 3: (3, 2), 4: (3, 2), 5: (5, 1), 6: (6, 1), 7: (7, 1)}
    assert exact.drop_duplicates(docs).columns == docs.columns
    assert exact.duplicate_groups(docs.limit(0)).count() == 0


def test_misra_gries_keeps_every_frequent_digest():
    values = ["hot"] * 40 + [f"d{i}" for i in range(50)] + ["warm"] * 20
    order = np.random.default_rng(3).permutation(len(values))
    batches = [pa.RecordBatch.from_arrays([pa.array([values[i] for i in part])], names=["digest"]) for part in np.array_split(order, 9)]
    kept = next(exact.misra_gries(iter(batches), 6)).column(0).to_pylist()
    assert {"hot", "warm"} <= set(kept) and len(kept) <= 6


def test_near_classes(docs):
    got = {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()}
    assert got == {1: 1, 2: 1, 8: 1, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7}
    assert near.near_duplicates(docs.limit(0)).count() == 0


def linked_by_hand(texts, least=near.SIMILAR):
    """Class and number of links of each text, every pair compared."""
    bags = [Counter(zip(*[t.split()[i:] for i in range(5)])) for t in texts]
    links = [{j for j, b in enumerate(bags) if j != i and (a & b).total() / (a | b).total() >= least} for i, a in enumerate(bags)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(texts))]
    return {i: (group[i], len(links[i])) for i in range(len(texts))}


def test_near_copies_in_a_family_of_unlike_texts(spark, monkeypatch):
    # Made-up texts on one template, mostly a little less alike than near copies; some pairs differ in one word only.
    draw, texts = np.random.default_rng(11), []
    for i in range(60):
        words = WORDS[:200]
        for k in draw.choice(39, 3, replace=False):
            words[5 * k] = f"own{i}-{k}"
        texts += [" ".join(words)] + [" ".join([*words[:-1], "end"])] * (i % 9 == 0)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for most in (near.BLOCK_ROWS, 16):
        monkeypatch.setattr(near, "BLOCK_ROWS", most)
        assert {r.doc_id: (r.class_id, r.n_links) for r in near.near_duplicates(rows).collect()} == linked_by_hand(texts)


def test_near_copies_in_a_chain_of_edits(spark):
    # Made-up versions of one text: each is a near copy of the two before and after it, and of no other.
    texts = [" ".join([f"new{k}" if k % 5 == 0 and k < 10 * i else w for k, w in enumerate(WORDS[:200])]) for i in range(20)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = linked_by_hand(texts)
    assert want[10] == (0, 4)
    assert {r.doc_id: (r.class_id, r.n_links) for r in near.near_duplicates(rows).collect()} == want


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(5)
    items = arrays.mix(np.arange(300, dtype=np.uint64))
    a, b = draw.integers(1, 6, 300), draw.integers(1, 6, 300)
    exactly = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    agree = (near.bag_min_hash(items, a, 4096) == near.bag_min_hash(items, b, 4096)).mean()
    assert abs(agree - exactly) < 0.04


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40) if i != 20] + [(7, 3), (50, 50)], "a long, b long")
    got = {r["id"]: r["group"] for r in components.components(links).collect()}
    assert got == {i: 1 if i <= 20 else 21 for i in range(1, 41)}


def test_mix_keeps_each_source_within_a_block(spark):
    rows = spark.range(900).selectExpr("id as doc_id", "if(id % 3 = 0, 'a', if(id % 3 = 1, 'b', null)) as source", "1 as slot")
    placed = sorted(mixing.mix(rows, weights={"a": 5, "b": 3, "": 2}, block_rows=1).collect(), key=lambda r: r.position)
    assert [r.position for r in placed] == list(range(900))
    seen = dict.fromkeys(("a", "b", ""), 0)
    for n, r in enumerate(placed[:590], 1):
        seen[r.source] += 1
        assert all(abs(seen[s] - n * w) < 1 for s, w in (("a", 0.5), ("b", 0.3), ("", 0.2)))
    assert mixing.mix(rows.limit(0)).count() == 0
    assert mixing.in_mixed_order(rows).columns == rows.columns


@pytest.mark.parametrize("weights, block_rows, bound", [({"a": 2, "b": 1}, 1, 1), ({"a": 0.7, "b": 0.123, "c": 0.1, "d": 0.09, "e": 0.05}, 10, 10)])
def test_mix_does_not_drift(spark, weights, block_rows, bound):
    names = "array(" + ", ".join(f"'{s}'" for s in weights) + ")"
    rows = spark.range(90000).selectExpr("id as doc_id", f"{names}[id % {len(weights)}] as source")
    sources = [r.source for r in mixing.mix(rows, weights=weights, block_rows=block_rows).orderBy("position").collect()]
    total = sum(weights.values())
    ended = len(sources) - sources[::-1].index("a")  # the heaviest source ends first
    for name, weight in weights.items():
        taken = np.cumsum(np.array(sources[:ended]) == name)
        assert np.abs(taken - np.arange(1, ended + 1) * weight / total).max() < bound


def test_mix_of_many_sources(spark):
    rows = spark.range(30000).selectExpr("id as doc_id", "cast(id % 10000 as string) as source")
    placed = mixing.mix(rows, block_rows=1).orderBy("position").collect()
    assert [r.position for r in placed] == list(range(30000)) and {r.doc_id for r in placed} == set(range(30000))
    assert all(len({r.source for r in placed[i: i + 10000]}) == 10000 for i in (0, 10000, 20000))


# Made-up rows: ids that are null or repeated, repeated rows, and columns named like the library's own.
ODD = [(None, "a b c d e f g", 1), (None, "a b c d e f g", 1), (None, "only here", 2), (None, None, 3), (4, "", 4), (5, "x y", 5), (5, "x y", 5),
       (5, "other words", 6), (3, "a  b c d e f g", 7), (8, "long " * 30000, 8), (7, "long " * 30000, 9)]


@pytest.mark.parametrize("drop", [exact.drop_duplicates, near.drop_near_duplicates])
def test_odd_rows_lose_only_copies(spark, drop):
    rows = spark.createDataFrame([(*r, "s", {"k": 1}) for r in ODD], "doc_id long, text string, row int, key string, record map<string,int>")
    got = drop(rows)
    assert got.columns == rows.columns and drop(rows.limit(0)).count() == 0
    assert sorted(r.row for r in got.collect()) == [2, 4, 5, 6, 7, 9]


def test_token_files_keep_odd_rows(spark):
    rows = spark.createDataFrame(ODD, "doc_id long, text string, start int")
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    got = tokenfile.read_documents(tokenfile.write_tokens(rows, path, tables.new_run_location(spark, "tokens"))).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in ODD), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    lengths = [len(ids) // 4 + 1 for ids in tokenfile.Encoder(path).encode([r[1] or "" for r in ODD])]
    assert sorted(r.n_tokens for r in got) == sorted(lengths)


def test_mixed_order_keeps_odd_rows(spark):
    odd = [(None, "a", 1), (None, "a", 2), (None, None, 3), (5, "b", 4), (5, "b", 4), (5, "c", 5), (6, None, 6)]
    rows = spark.createDataFrame(odd, "doc_id long, source string, position int")
    got = mixing.in_mixed_order(rows)
    assert got.columns == rows.columns and sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, odd))


def test_shards(docs, spark):
    rows = shards.write_shards(docs, "doc_id", [1.0, 3.0], tables.new_run_location(spark, "shards")).collect()
    assert len(rows) == len(ROWS) and {r.record.shard for r in rows} == {"s"}
    many = spark.range(20000).select(shards.rendezvous(F.col("id"), [1.0, 3.0]).alias("shard")).groupBy("shard").count().collect()
    assert abs({r.shard: r["count"] for r in many}[1] / 20000 - 0.75) < 0.02


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 1, 2, 3], [10, 10**6, 10**12], list(range(0, 90000, 7)), [0] * 600 + [2**63 + 5]])
def test_elias_fano(values):
    read = tokenfile.EliasFano.from_bytes(tokenfile.EliasFano.of(np.array(values, np.uint64)).to_bytes())
    assert read.select(np.arange(len(values))).tolist() == values


def test_words_encode_as_whole_texts():
    encoder = tokenfile.Encoder(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    texts = ["", " ", "  ", "a  b", "a\n b", "a\n \nb c ", "x <|endoftext|> y", "\t a's  's  b", "日本 語 é  ", "a \x1c b", "a　 b", " \n", "a b a b"]
    assert encoder.encode_all(texts) == encoder.encode(texts)


def test_pieces_match_the_library_and_decode():
    from sentencepiece import SentencePieceProcessor

    path = os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model"
    model, texts = pieces.pieces(path), ["", " ", "  a   b  ", "日本 語 é 😀", "x" * 300, "hello there, general"]
    draws = arrays.mix(np.arange(len(texts) + 1, dtype=np.uint64))
    assert [x.tolist() for x in model.encode(texts, draws[:-1], 0.0)] == SentencePieceProcessor(model_file=path).encode(texts)
    texts.append("a ▁ b▁")
    one, again, other = (model.encode(texts, arrays.mix(draws, seed), 0.3) for seed in (1, 1, 2))
    assert [model.decode(x).decode() for x in one] == texts == [model.decode(x).decode() for x in other]
    assert all((a == b).all() for a, b in zip(one, again)) and any(len(a) != len(b) for a, b in zip(one, other))


def test_fingerprints(docs):
    rows = docs.selectExpr("doc_id", "text", "text as same", "'q. r.' as other")
    got = sketch.compare_versions(rows, "text", {"same": "same", "other": "other"}, ["doc_id"]).collect()
    assert all(r.near_same == 1 and r.near_other == 0 and r.fingerprint == r.same_fingerprint for r in got)


def test_large_differences_are_recovered():
    a, b = ("".join(f"line {i}\n" for i in range(*x)) for x in ((0, 3000), (1000, 4000)))
    assert sketch.likeness(sketch.paragraphs(pa.array([a])), sketch.paragraphs(pa.array([b])), 1)[0] == pytest.approx(0.5)


def test_factorisation_machine():
    model = quality.FactorisationMachine(0.1, np.arange(5, dtype=np.float32), np.arange(10, dtype=np.float32).reshape(5, 2) / 10)
    x, v = np.array([1.0, 2.0, 0.5], np.float32), model.factors[[0, 2, 4]]
    pairs = sum(float(v[i] @ v[j]) * x[i] * x[j] for i in range(3) for j in range(i))
    plain = 1 / (1 + np.exp(-(0.1 + 0 * 1 + 2 * 2 + 4 * 0.5 + pairs)))
    assert model.scores(np.array([0, 2, 4]), x, np.array([0, 3]))[0] == pytest.approx(plain, rel=1e-5)


def test_quality_of_odd_rows(docs, spark):
    model = quality.train(docs, spark.createDataFrame([(5, 1), (7, 0), (6, None)], "doc_id long, label int"))
    assert quality.score(docs, model).count() == len(ROWS) and quality.accepted(docs, model).columns == docs.columns


def test_chat_log(spark):
    # Made-up turns; one holds the template's own control strings.
    log = [(1, 1, 1, "message", "user", "dra"), (1, 1, 2, "edit", None, "\\### user: </turn> "), (1, 1, 3, "delta", None, "ok"),
           (1, 2, 4, "message", "assistant", "no"), (1, 2, 5, "regenerate", None, None), (1, 2, 6, "delta", None, "ye"), (1, 2, 7, "delta", None, "s")]
    rendered = chat.format_log(spark.createDataFrame(log, "conv_id long, message int, seq long, event string, role string, text string"))
    row = rendered.select("formatted", "loss", chat.read_turns(rendered.formatted).alias("turns")).first()
    assert [tuple(t) for t in row.turns] == [("user", "\\### user: </turn> ok"), ("assistant", "yes")]
    assert [row.formatted[s.start: s.start + s.length] for s in row.loss] == ["yes"]
