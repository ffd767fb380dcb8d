"""Text operators on small made-up rows: exact round trips, brute-force versions and held-out accuracy."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxverify.llm.components import connected_components
from wxverify.llm.decontaminate import find_leaks
from wxverify.llm.edit_counts import count_trees, counts_after_edits, redactions
from wxverify.llm.encoding import SharedEncoder, tokenizer_path
from wxverify.llm.jaccard_join import similar_components
from wxverify.llm.kd_search import top_k
from wxverify.llm.language import predict_language
from wxverify.llm.lm_score import score_domain
from wxverify.llm.packing import best_fit, pack_documents
from wxverify.llm.quality import score_quality
from wxverify.llm.token_store import PerfectHash, TokenShard, read_token_store, write_token_store
from wxverify.llm.toxicity import score_toxicity
from wxverify.session import work_path

SCHEMA = "doc_id long, text string, lang string, score string"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu") for b in ("re", "sa", "no", "vi") for c in ("", "n", "st", "ble")]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


def rows(first: int = 100) -> list[tuple]:
    """Made-up documents with every odd case: null, empty, blank and long texts, repeated rows, a null key."""
    odd = [None, "", " \n\t ", "!!! ???", "één woord", "it's a_b  c d\x1c e!\x1cf", "x" * 5000, prose(1, 30_000),
           "end<|endoftext|>next  <|endoftext|> \n<|endoftext|>"]
    out = [(k, text, "aa", "own") for k, text in enumerate(odd)]
    return out + [out[4], (None, prose(2, 40), None, None)] + [(first + k, prose(k, 60), "aa", "own") for k in range(30)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def encoder(spark):
    return SharedEncoder(spark, tokenizer_path())


@pytest.fixture(scope="module")
def ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_equals_tokenizer(encoder, ids):
    draw = random.Random(3)
    texts = ["".join(draw.choice(" \n\t\x1c a'_sé9.,!٣½́漢<") for _ in range(60)) for _ in range(400)]
    texts += ["".join(draw.choice(["<|endoftext|>", "a", " ", "'s", "_", "<|", "|>", "\n"]) for _ in range(12)) for _ in range(400)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.get().encode(texts)] == [ids(t) for t in texts]
    assert len(ids("end<|endoftext|>next")) == 3


def test_packing_covers_every_document(docs, encoder, ids):
    found = pack_documents(docs, encoder, capacity=64).toPandas()
    assert (found.groupby("sequence_id")["length"].sum() <= 64).all()
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
    want = sorted((d[0] or -1, checksum((ids(d[1]) + [2])[:(len(ids(d[1])) % 64) + 1])) for d in rows())
    first = found[found["piece"] == 0]
    assert sorted(zip(first["doc_id"].fillna(-1).replace(0, -1).astype(int), first["ids_crc32"])) == want


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


def test_store_round_trip(spark, docs, encoder, ids):
    manifest = write_token_store(docs, encoder, work_path(spark, "store"))
    got = read_token_store(manifest).orderBy("start").collect()
    want, start = [], 0
    for key, text, *_ in sorted(rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        own = ids(text) + [0]
        want.append((key, start, len(own), checksum(own)))
        start += len(own)
    assert [tuple(r) for r in got] == want
    shards = [TokenShard(r["path"]) for r in manifest.collect()]
    assert [x.tolist() for s in shards if (x := s.get(105)) is not None] == [ids(prose(5, 60)) + [0]]
    assert all(s.get(999_999) is None for s in shards)


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-2 ** 62, 2 ** 62, 5000))
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_edited_counts_equal_counts_of_edited_text(docs, encoder, ids):
    draw, own = random.Random(5), encoder.get()
    for seed in range(60):
        text = prose(seed, 200)
        tree = count_trees([text], own)[0]
        for _ in range(5):
            start = draw.randrange(len(text) + 1)
            end, new = min(len(text), start + draw.randrange(300)), draw.choice(["", " ", "!", "\n\n", " new words"])
            tree.replace(start, end, new, lambda t: len(ids(t)))
            text = text[:start] + new + text[end:]
            assert tree.tokens == len(ids(text))
    got = {r["doc_id"]: r for r in counts_after_edits(docs, encoder).collect()}
    assert got[0]["n_tokens"] == 0 and got[7]["n_tokens"] == len(ids(prose(1, 30_000)))
    # Made-up personal data.
    assert [x[2] for x in redactions("a.b@c.org from 10.0.0.1")] == ["<EMAIL>", "<IP>"]


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_join_equals_brute_force(spark):
    draw, texts = random.Random(7), []
    for group in range(25):
        base = prose(group, draw.choice([1, 3, 5, 7, 9, 12, 40, 90])).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            texts.append(" ".join(copy[:len(copy) - draw.randrange(2)]).upper() if draw.random() < 0.3 else " ".join(copy))
    texts += [None, "", " "]
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    got = similar_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(k, len(sets[k]), root[k]) for k in range(len(texts))]


def test_rows_without_an_own_id_link(spark):
    first, other = prose(1, 60), prose(2, 60)
    rows = [(1, first), (None, f"{first} new"), (None, f"{first} new"), (7, other), (7, f"{first} more words"), (8, f"{other} end"), (None, prose(3, 60))]
    found = similar_components(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted(((r["doc_id"] or 0, r["component_id"] or 0) for r in found.collect()))
    assert got == [(0, 0), (0, 1), (0, 1), (1, 1), (7, 1), (7, 7), (8, 7)]


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(links).select("root").distinct().collect() == [(0,)]


def test_search_equals_brute_force(spark):
    points = np.random.default_rng(2).integers(-4, 5, (900, 6))  # small values make many ties
    data = [(k, p.tolist()) for k, p in enumerate(points)] + [(5000, None), (5001, [1, None, 1, 1, 1, 1]), (5002, [1])]
    frame = spark.createDataFrame(data, "vec_id long, vector array<long>")
    got = sorted(map(tuple, top_k(frame, F.col("vec_id") % 20 == 0, 5, rows_per_shard=300, queries_per_block=20).collect()))
    want = []
    for q in range(0, 900, 20):
        scores = points @ points[q]
        best = [k for k in np.lexsort((np.arange(900), -scores)) if k != q][:5]
        want += [(q, rank + 1, int(k), int(scores[k])) for rank, k in enumerate(best)]
    assert got == want


def test_leaks_with_edits_are_found_and_others_left(spark):
    passage = prose(50, 30)
    edited = passage.upper().replace(" ", ", ", 3)[:-1] + "q"
    texts = [prose(1, 80), f"{prose(2, 50)} {passage} {prose(3, 50)}", f"{prose(4, 9)} {edited} {prose(5, 50)}", None, "", passage[:60]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, passage), (2, None), (3, "short")], "item_id long, text string")
    got = {r["doc_id"]: r["leaks"] for r in find_leaks(docs, bench).collect()}
    assert [k for k, own in sorted(got.items()) if own] == [1, 2]
    assert texts[1][got[1][0]["begin"]:got[1][0]["end"]] == passage and got[1][0]["edits"] == 0


def test_edited_passages_at_the_borders_of_texts(spark):
    passage = prose(50, 30)
    cut = passage[passage.index(" ") + 1:]
    texts = [prose(1, 40), f"{cut} {prose(2, 40)}", prose(3, 40), passage[1:], f"{prose(4, 40)} {passage[:-2]}", prose(5, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    found = {r["doc_id"]: [texts[r["doc_id"]][x["begin"]:x["end"]] for x in r["leaks"]] for r in find_leaks(docs, bench).collect()}
    assert found == {0: [], 1: [cut], 2: [], 3: [passage[1:]], 4: [passage[:-2]], 5: []}


def fewest_edits(passage: str, text: str) -> int:
    """Edits between a passage and the part of a text that is most like it."""
    above = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        row = [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (letter != other)))
        above = row
    return min(above)


def test_passages_of_any_length_are_found_within_their_edits(spark):
    draw = random.Random(11)
    letters = lambda n: "".join(draw.choice("abcdefghijklmnopqrstuvw") for _ in range(n))
    bench, texts = [], []
    for size in range(13, 121):
        passage = letters(size)
        budget = int(size * 0.08)
        for extra in (0, 1):
            edited, count = list(passage), budget + extra
            for k in range(count):  # spread evenly, so that the longest part without an edit is shortest
                at = (k + 1) * size // (count + 1)
                edited[at] = draw.choice(["", "x", "x", passage[at] + "y"])
            texts.append((len(texts), f"{letters(40)} {''.join(edited)} {letters(40)}", size))
        bench.append((size, passage))
    docs = spark.createDataFrame(texts, "doc_id long, text string, found int")
    found = {r["doc_id"]: {x["item_id"]: x["edits"] for x in r["leaks"]}
             for r in find_leaks(docs, spark.createDataFrame(bench, "item_id long, text string")).collect()}
    for key, text, size in texts:
        fewest = fewest_edits(dict(bench)[size], text)
        assert found[key] == ({size: fewest} if fewest <= int(size * 0.08) else {}), (size, text)


def test_blocks_of_a_long_benchmark_add_up(spark):
    passages = [(k, prose(100 + k, 12)) for k in range(12)]
    texts = [(k, f"{prose(k, 20)} {p} {passages[k - 1][1]}", "kept") for k, p in passages]
    docs = spark.createDataFrame(texts, "doc_id long, text string, before string")
    bench = spark.createDataFrame(passages, "item_id long, text string")
    whole, blocks = (sorted((r["doc_id"], r["before"], sorted(map(tuple, r["leaks"]))) for r in find_leaks(docs, bench, **more).collect())
                     for more in ({}, {"chars_per_block": 200}))
    assert whole == blocks and all(len(x[2]) >= 2 for x in whole)


def test_short_passages_are_found_word_for_word(spark):
    texts = ["Één zin: it's Paris, France!", "parisian france", None, "paris", "x paris\nfrance paris france", "in paris"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame([(1, "Paris France."), (2, "één"), (3, "?!"), (4, "in Paris")], "item_id long, text string")
    found = {r["doc_id"]: [(x["item_id"], texts[r["doc_id"]][x["begin"]:x["end"]], x["edits"]) for x in r["leaks"]]
             for r in find_leaks(docs, bench).collect()}
    assert found == {0: [(2, "Één", 0), (1, "Paris, France", 0)], 1: [], 2: [], 3: [],
                     4: [(1, "paris\nfrance", 0), (1, "paris france", 0)], 5: [(4, "in paris", 0)]}


def labelled(spark):
    """Made-up documents: bad ones end their words with marks and hold made-up insults."""
    good = [(k, prose(k, 50), "aa", 1, 0) for k in range(120)]
    bad = [(k, re.sub(" ", "!! ", prose(k, 50)) + " zog vug zog", "bb", 0, 1) for k in range(120, 240)]
    frame = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, quality int, toxic int")
    return frame.select("doc_id", "text", "lang"), frame.select("doc_id", "quality", "toxic")


def test_scores_on_held_out_rows(spark):
    docs, labels = labelled(spark)
    learn = F.col("doc_id") % 3 != 0
    for found, label in ((score_quality(docs, labels, learn), "quality"), (score_toxicity(docs, labels, learn), "toxic")):
        wrong = found.join(labels, "doc_id").where(~learn & ((F.col("score") >= 0.5).cast("int") != F.col(label)))
        assert wrong.count() == 0
    assert score_domain(docs, labels).where("score IS NULL").count() == 0


def test_evidence_is_the_nearest_by_all_words(spark):
    texts = [prose(k, 40) for k in range(60)] + [prose(7, 40), prose(8, 20) + " unseen words " + prose(9, 20), "unseen"]
    split = [Counter(t.split()) for t in texts]
    found_in = Counter(w for t in split[:60] for w in t)

    def vector(own: Counter) -> dict[str, float]:
        weights = {w: (1 + math.log(n)) * math.log(61 / max(1, found_in[w])) for w, n in own.items()}
        return {w: x / math.hypot(*weights.values()) for w, x in weights.items()}

    vectors = [vector(own) for own in split]
    frame = spark.createDataFrame([(k, t, k % 2) for k, t in enumerate(texts)], "doc_id long, text string, toxic int")
    found = {r["doc_id"]: r["evidence"] for r in score_toxicity(frame, frame, F.col("doc_id") < 60).collect()}
    for k, own in enumerate(vectors):
        cosines = [sum(x * other.get(w, 0) for w, x in own.items()) for other in vectors[:60]]
        best = sorted((c for c in cosines if c > 0), reverse=True)[:3]
        assert [x["similarity"] for x in found[k]] == pytest.approx(best)
        assert all(cosines[x["doc_id"]] == pytest.approx(x["similarity"]) and x["label"] == x["doc_id"] % 2 for x in found[k])


def test_target_model_counts_every_document_with_the_label(spark):
    twins = spark.range(13_000).selectExpr("id AS doc_id", "concat_ws(' ', 'a' || id % 6500, 'b' || id % 6500) AS text")
    found = score_domain(twins, twins.select("doc_id", F.lit(1).alias("quality")))
    assert found.where("abs(score) > 1e-6").count() == 0  # the target is the whole corpus


def test_nearest_examples_of_many_equal_brute_force(spark):
    """More examples than are searched in one step, and more words than the table of common ones holds."""
    draw = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in ("a", "ei", "o", "u") for c in WORDS[:12]]
    texts = [" ".join(words[min(int(draw.expovariate(0.01)), len(words) - 1)] for _ in range(draw.randrange(3, 40))) for _ in range(960)]
    texts[7], texts[8] = "some common phrase kalo", "some common phrase " + texts[8]
    learned = 900
    frame = spark.createDataFrame([(k, t, k % 2) for k, t in enumerate(texts)], "doc_id long, text string, toxic int")
    found = {r["doc_id"]: r["evidence"] for r in score_toxicity(frame, frame, F.col("doc_id") < learned).collect()}
    counts = [Counter(t.split()) for t in texts]
    seen = Counter(w for c in counts[:learned] for w in c)
    assert len(seen) > 400

    def vector(own: Counter) -> dict:
        weights = {w: (1 + math.log(n)) * math.log((learned + 1) / max(1, seen[w])) for w, n in own.items()}
        norm = math.sqrt(sum(x * x for x in weights.values()))
        return {w: x / norm for w, x in weights.items()}

    vectors = [vector(c) for c in counts]
    for k in range(len(texts)):
        cosines = sorted(((-round(sum(x * vectors[j].get(w, 0) for w, x in vectors[k].items()), 9), j) for j in range(learned)))[:3]
        assert [(e["doc_id"], pytest.approx(e["similarity"])) for e in found[k]] == [(j, -c) for c, j in cosines if c < 0], k


def test_domain_losses_equal_those_of_plain_counts(spark):
    texts = [prose(k, 40) for k in range(30)] + ["", None, "lone"] + [prose(3, 40)]
    good = [k % 3 == 0 for k in range(len(texts))]
    split = [(t or "").split() for t in texts]
    vocabulary = len(set().union(*split))

    def loss(own: list[str], corpus: list[list[str]], size: int, inside: bool) -> float:
        words, pairs = Counter(w for t in corpus for w in t), Counter(p for t in corpus for p in zip(t, t[1:]))
        scale, total = size / words.total(), 0.0
        if inside:
            words.subtract(own)
            pairs.subtract(zip(own, own[1:]))
        for before, word in zip([None, *own], own):
            chance = (words[word] * scale + 0.1) / (size + 0.1 * vocabulary)
            if before:
                seen = words[before] * scale
                chance = (min(seen, pairs[before, word] * scale) + 5 * chance) / (seen + 5)
            total -= math.log(chance)
        return total / max(1, len(own))

    target = [t for t, g in zip(split, good) if g]
    size = sum(map(len, target))
    frame = spark.createDataFrame([(k, t, int(g)) for k, (t, g) in enumerate(zip(texts, good))], "doc_id long, text string, quality int")
    found = {r["doc_id"]: r for r in score_domain(frame, frame).collect()}
    assert len(found) == len(texts)
    for k, own in enumerate(split):
        want = loss(own, target, size, good[k]), loss(own, split, size, True)
        assert (found[k]["target_loss"], found[k]["background_loss"]) == pytest.approx(want)


def test_odd_rows_and_clashing_columns(spark, docs):
    _, labels = labelled(spark)
    for found in (score_quality(docs, labels, F.lit(True)), score_toxicity(docs, labels, F.lit(True)),
                  predict_language(docs, F.lit(True))):
        assert found.count() == len(rows()) and found.where("score NOT BETWEEN 0 AND 1 OR score IS NULL").count() == 0
    und = predict_language(docs, F.lit(True)).where("lang_pred = 'und'").select("doc_id").collect()
    assert sorted(r[0] for r in und) == [0, 1, 2, 3]


def test_empty_tables(spark, docs, encoder):
    none, labels = docs.limit(0), labelled(spark)[1].limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    yes = F.lit(True)
    for found in (pack_documents(none, encoder), counts_after_edits(none, encoder), similar_components(none), find_leaks(none, bench),
                  read_token_store(write_token_store(none, encoder, work_path(spark, "store"))), score_domain(none, labels),
                  score_quality(none, labels, yes), score_toxicity(none, labels, yes), predict_language(none, yes),
                  top_k(spark.createDataFrame([], "vec_id long, vector array<long>"), yes, 5)):
        assert found.count() == 0
