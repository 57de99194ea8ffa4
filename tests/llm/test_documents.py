"""Jobs on documents, against brute-force versions, exact round trips and held-out labels."""

import hashlib
import os
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from quarry.llm import near_copies as copies
from quarry.llm import packing, queries
from quarry.llm.fingerprints import from_text, fingerprints, merge, resemblance, sketch
from quarry.llm.languages import identify, learn_languages
from quarry.llm.mixing import mix_sources
from quarry.llm.near_copies import near_copies
from quarry.llm.packing import Limits, pack_examples, pack_texts
from quarry.llm.quality import learn_quality, quality
from quarry.llm.samples import labelled_sample
from quarry.llm.toxicity import Lexicon, density, learn_lexicon, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string, key long"


@pytest.fixture(scope="session")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def documents(folder):
    return pd.read_parquet(os.path.join(folder, "documents.parquet"))


@pytest.fixture(scope="session")
def labels(folder):
    return pd.read_parquet(os.path.join(folder, "labels.parquet"))


def odd_documents(spark):
    """Rows made up for the tests: nulls, empty and very long texts, repeated rows, and columns whose names clash."""
    base = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(1, base, "en", "a"), (1, base, "en", "a"), (2, None, None, None), (3, "", "en", "a"), (4, " \n ", "en", ""),
            (5, base + " " + base, "en", "b"), (6, "word " * 60_000, "en", "a"), (None, "alone here", "en", "a"),
            (7, "Zwei \u00fc \U0001F600 e\u0301", "de", "b"), (8, "12 ?? 34", None, "b")]
    return spark.createDataFrame([(*r, None if r[1] is None else len(r[1]), "x", 7) for r in rows], COLUMNS)


def shingles(text):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force_groups(ids, texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    seen = set()
    for group in holders.values():
        for a in group:
            for b in group:
                if a < b and (a, b) not in seen:
                    seen.add((a, b))
                    if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                        x, y = sorted((find(a), find(b)))
                        root[y] = x
    least = {}
    for i, d in enumerate(ids):
        least[find(i)] = min(d, least.get(find(i), d))
    return {d: (len(s), least[find(i)]) for i, (d, s) in enumerate(zip(ids, sets))}


def test_near_copies_equal_brute_force(spark, folder, documents):
    got = {r[0]: (r[1], r[2]) for r in queries.document_near_copies(spark, folder).collect()}
    assert got == brute_force_groups(documents.doc_id.tolist(), documents.text.tolist())


def test_near_copies_in_chains_and_at_the_threshold(spark):
    """Texts made up for the test: each differs from the next by a few words, the ends by many."""
    random = np.random.default_rng(1)
    rows, n = [], 0
    for length in (5, 9, 14, 40, 90, 300):
        words = [f"w{random.integers(1e9)}" for _ in range(length)]
        for _ in range(25):
            rows.append((n, " ".join(words)))
            n += 1
            for _ in range(random.integers(0, 1 + length // 30) + (length < 60 and random.random() < 0.3)):
                words[random.integers(length)] = f"w{random.integers(1e9)}"
    shared = " ".join(f"common{i}" for i in range(60))  # a passage that many otherwise different texts hold
    rows += [(n + i, shared + " " + " ".join(f"own{i}x{j}" for j in range(20 + i))) for i in range(60)]
    got = {r[0]: (r[1], r[2]) for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()}
    assert got == brute_force_groups(*map(list, zip(*rows)))


def test_only_likely_links_are_checked_with_whole_sets(spark, monkeypatch):
    """Long texts made up for the test: all hold one passage, and only the last two are near copies."""
    passage = " ".join(f"common{i}" for i in range(300))
    texts = [f"{passage} " + " ".join(f"own{n}x{i}" for i in range(1500)) for n in range(12)]
    rows = list(enumerate([*texts, texts[-1] + " and an ending"]))
    checked = set()
    load = copies.shingles_of
    monkeypatch.setattr(copies, "shingles_of", lambda docs, pairs: (checked.update(map(tuple, pairs.collect())), load(docs, pairs))[1])
    got = {r[0]: (r[1], r[2]) for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()}
    assert got == brute_force_groups(*map(list, zip(*rows)))
    assert len(checked) == 1


def test_exact_links_need_one_python_worker_a_task(spark):
    few = np.arange(100, dtype=np.uint64)
    sets = spark.createDataFrame([(k, (few + np.uint64(max(0, k - 2))).tobytes()) for k in range(-3, 60)], "key long, shingles binary")
    pairs = spark.createDataFrame([(-3, 2), (1, 12), (2, 59)], "a long, b long")
    ends = copies.ends_of(sets, pairs)
    assert {-3, 1, 2, 12, 59} == {r.key for r in ends.collect()}
    links = copies.exact_links(pairs, ends, 80)
    assert links._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert {tuple(r) for r in links.collect()} == {(-3, 2), (1, 12)}


def test_sets_are_taken_in_small_pieces():
    texts = [f"one two three four five {i % 40} six seven eight nine" for i in range(100)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    parts = list(copies.new_sets(iter([batch]), 500))
    assert max(map(len, parts)) <= 10 and sum(map(len, parts)) == 40
    sets = copies.shingle_sets(batch.column("text"))
    every, counts = np.unique(np.concatenate(sets), return_counts=True)
    for found, expected in zip(copies.recurring(sets, 3), (every[counts > 2], counts[counts > 2])):
        assert found.tolist() == expected.tolist()


def test_near_copies_of_odd_rows(spark):
    got = {(r[0], r[1], r[2]) for r in near_copies(odd_documents(spark), "doc_id", "text").collect()}
    assert {(1, 8, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4), (6, 1, 6)} <= got
    assert near_copies(odd_documents(spark).limit(0), "doc_id", "text").count() == 0


def test_packed_pieces_hold_every_token_once(spark, folder, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = queries.packed_sequences(spark, folder).toPandas()
    ids = {d: np.array(tokenizer.encode(t, add_special_tokens=False).ids + [1], "<u4") for d, t in zip(documents.doc_id, documents.text)}
    for d, pieces in got.sort_values("start").groupby("doc_id"):
        at = 0
        for p in pieces.itertuples():
            assert p.start == at and p.doc_tokens == len(ids[d])
            assert p.ids_crc32 == zlib.crc32(ids[d][at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids[d])
    assert set(got.doc_id) == set(ids)
    used = 0
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]]
        used += pieces.length.sum()
        assert pieces.length.sum() <= 2048
    assert used > 0.98 * 2048 * got.sequence_id.nunique()


def test_packing_keeps_all_limits():
    random = np.random.default_rng(3)
    limits = Limits(tokens=100, segments=4, loss_tokens=60, min_cut=5, pool=50)
    examples = [(i, random.integers(0, 9, random.integers(1, 250)).astype(np.uint32), int(random.integers(0, 50))) for i in range(300)]
    packed = list(pack_examples(examples, limits))
    for s in packed:
        assert sum(len(p.ids) for p in s) <= 100 and len(s) <= 4 and sum(p.loss() for p in s) <= 60
    for i, ids, _ in examples:
        pieces = sorted((p.start, p.ids.tolist()) for s in packed for p in s if p.id == i)
        assert sum((p for _, p in pieces), []) == ids.tolist()


def test_packing_of_odd_rows(spark):
    got = pack_texts(odd_documents(spark), "doc_id", "text").toPandas()
    assert got.length.sum() == got.drop_duplicates(["id", "start", "sequence_id", "offset"]).length.sum()
    assert got[got.id.isin([2, 3, 4])].doc_tokens.tolist() == [1, 1, 1]
    assert got[got.id == 6].length.sum() == 60_001
    assert pack_texts(odd_documents(spark).limit(0), "doc_id", "text").count() == 0


def test_fingerprints_follow_the_next_document(spark, folder, documents):
    got = queries.document_fingerprints(spark, folder).toPandas().set_index("doc_id")
    d = documents.sort_values("doc_id")
    texts = d.text.tolist()
    assert len(got) == len(d)
    off = []
    for i, id in enumerate(d.doc_id):
        t, n = texts[i], texts[(i + 1) % len(texts)]
        edited = t[:len(t) - len(t) // 2] + n[:len(t) // 2]
        r = got.loc[id]
        assert r.n_chars == len(t) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(t), shingles(edited)
        off.append(abs(r.near_edited - len(a & b) / len(a | b)))
    assert np.mean(off) < 0.04 and max(off) < 0.25


def test_sketches_merge_and_survive_as_text(spark):
    random = np.random.default_rng(2)
    a, b = (np.unique(random.integers(0, 2**63, 5000).astype(np.uint64) * np.uint64(2)) for _ in range(2))
    assert (merge(sketch(a), sketch(b)) == sketch(np.union1d(a, b))).all()
    assert resemblance(sketch(a), sketch(np.union1d(a, b))) == pytest.approx(0.5, abs=0.15)
    rows = {r["doc_id"]: r for r in fingerprints(odd_documents(spark), "doc_id", "text").collect()}
    assert rows[2]["fingerprint"] == rows[3]["fingerprint"] == "" and rows[2]["near_next"] == 1.0
    assert len(from_text(rows[1]["fingerprint"])) == 8
    assert fingerprints(odd_documents(spark).limit(0), "doc_id", "text").count() == 0


def test_mixture_meets_its_targets(spark, folder, documents):
    got = queries.source_mixture(spark, folder).toPandas().merge(documents[["doc_id", "source", "text"]], on="doc_id")
    assert (got["size"] == got.text.map(lambda t: len(WORD.findall(t)))).all() and (got.taken <= 2 * got["size"]).all()
    per = got.groupby("source").agg(size=("size", "sum"), stated=("source_size", "first"), target=("target", "first"), taken=("taken", "sum")).sort_index()
    assert (per["size"] == per.stated).all()
    weight, cap = np.resize([3.0, 1.0, 2.0], len(per)), 2.0 * per["size"].to_numpy()
    low, high = 0.0, cap.max()
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if np.minimum(cap, level * weight).sum() < 1.5 * per["size"].sum() else (low, level)
    assert np.allclose(per.target, np.minimum(cap, level * weight), rtol=1e-6)
    assert (abs(per.taken - per.target) / per.target).max() < 0.02
    again = queries.source_mixture(spark, folder).toPandas().set_index("doc_id").taken
    assert again.sort_index().equals(got.set_index("doc_id").taken.sort_index())


def test_mixture_of_odd_rows(spark):
    got = mix_sources(odd_documents(spark), "doc_id", "text", "source", [3, 1, 2]).toPandas()
    assert len(got) == 10 and got[got.doc_id == 2].taken.tolist() == [0]
    assert mix_sources(odd_documents(spark).limit(0), "doc_id", "text", "source", [1]).count() == 0


def held_out_area(scored, truth):
    """Share of (good, bad) pairs of held-out rows that the score puts in the right order."""
    both = scored[scored.held_out].merge(truth, on="doc_id")
    high, low = (both[both.label == x].score.to_numpy() for x in (1, 0))
    return float(((high[:, None] > low) + 0.5 * (high[:, None] == low)).mean())


def test_quality_orders_held_out_documents(spark, folder, labels):
    got = queries.document_quality(spark, folder).toPandas()
    assert got.score.between(0, 1).all() and (got.predicted == (got.score >= 0.5)).all()
    assert held_out_area(got, labels.rename(columns={"quality": "label"})) > 0.95


def test_toxicity_finds_held_out_documents(spark, folder, labels):
    got = queries.document_toxicity(spark, folder).toPandas()
    assert held_out_area(got, labels.rename(columns={"toxic": "label"})) > 0.9


def test_toxicity_folds_disguised_terms_and_spares_phrases():
    found = Lexicon({"idiot": 3.0, "trash": 2.0}).automaton()
    for text in ("you idiot", "you 1D10T!", "you \u0456di\u043et", "IDIOTS"):
        assert density(text, found) > 0
    for text in ("the trash can", "unidiotic", "", None, "fine words"):
        assert density(text, found) == 0
    assert density("idiot " + "word " * 1000, found) < density("idiot word", found)


def test_languages_of_held_out_documents(spark, folder, documents):
    got = queries.document_languages(spark, folder).toPandas().merge(documents, on="doc_id")
    assert (got[got.held_out].lang_pred == got[got.held_out].lang).mean() > 0.97


def test_corpus_keeps_documents_that_mix_languages(spark, folder, documents):
    """Mixtures of the given documents, and texts made up for the test: noise, and a sentence in a language that was not learned."""
    whole = documents[documents.text.str.len() > 400].drop_duplicates("lang").sort_values("lang")
    parts = whole.text.str[:400].tolist()
    assert len(parts) == 4
    noise = "".join(np.random.default_rng(4).choice(list("abcdefghijklmnopqrstuvwxyz   "), 400))
    finnish = "Kaikki ihmiset syntyv\u00e4t vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu j\u00e4rki ja omatunto. " * 3
    texts = {-1: " ".join(parts), -2: " ".join(parts[:3]), -3: " ".join(parts[:2]) + parts[2][:40], -4: "ok", -5: noise, -6: finnish, -7: "12 ?", -8: None}
    added = spark.createDataFrame([(i, t, None, "made up") for i, t in texts.items()], "doc_id long, text string, lang string, source string")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text", "lang", "source").unionByName(added)
    kept = {r[0] for r in corpus_pipeline.drop_undetermined_languages(spark, docs, folder).select("doc_id").collect()}
    assert {i for i in kept if i < 0} == {-1, -2, -3, -4}
    assert kept >= set(documents.doc_id)


def test_scores_of_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 1), (5, 1, 0), (8, 0, 1)], "doc_id long, quality int, toxic int")
    languages = learn_languages(docs, "doc_id", "text", "lang")
    found = {r[0]: r[1] for r in docs.select("doc_id", identify(languages, "text")).collect()}
    assert [found[i]["language"] for i in (2, 3, 4, 8)] == ["und"] * 4 and found[7]["language"] == "de"
    model = learn_quality(docs, labels, "doc_id", "text", "quality", epochs=1)
    lexicon = learn_lexicon(docs, labels, "doc_id", "text", "toxic")
    for column in (quality(model, "text"), toxicity(lexicon, "text")):
        scores = [r[0] for r in docs.select(column).collect()]
        assert len(scores) == 10 and all(0 <= x <= 1 for x in scores)
        assert docs.limit(0).select(column).count() == 0
    nothing = docs.limit(0)
    assert learn_languages(nothing, "doc_id", "text", "lang").names == ()
    assert docs.select(quality(learn_quality(nothing, labels, "doc_id", "text", "quality"), "text")).count() == 10


def test_token_ids_do_not_depend_on_what_came_before():
    """Special tokens count in their exact case only, and words that differ in few letters have ids of their own."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    special = next(t.content for t in Tokenizer.from_file(path).get_added_tokens_decoder().values())
    swap = str.maketrans("ab", "ba")
    odd = "a"
    while len(odd) < 2048:
        odd += odd.translate(swap)
    texts = [special, special.upper(), f"x {special.title()} x", special.lower(), odd, odd.translate(swap), "Word word WORD"]
    plain = Tokenizer.from_file(path)
    for order in (texts, texts[::-1]):
        found = packing.WordEncoder(path).encode(pa.array(order))
        assert [f.tolist() for f in found] == [plain.encode(t, add_special_tokens=False).ids for t in order]


def test_sampled_labels_may_sit_beside_any_columns(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "x", 0) for i in range(400)], "id long, text string, drawn_id string, place long")
    labels = spark.createDataFrame([(i, i % 2 if i % 7 else None) for i in range(400)] + [(None, 1)], "id long, good long")
    sample = labelled_sample(docs, labels, "id", "good", 30).collect()
    assert len(sample) == 60 and all(r.label == r.id % 2 and r.drawn_id == "x" for r in sample)


def test_terms_of_three_letters_are_learned_as_whole_words(spark):
    rows = [(i, f"river stone bab number{i} cloud" if i % 2 else f"river stone number{i} babble cloud") for i in range(200)]
    docs = spark.createDataFrame(rows, "id long, text string")
    lexicon = learn_lexicon(docs, docs.selectExpr("id", "id % 2 AS toxic"), "id", "text", "toxic")
    assert set(lexicon.weights) == {"bab "}
    found = {r.id: r.s for r in docs.select("id", toxicity(lexicon, "text").alias("s")).collect()}
    assert all((s >= 0.5) == bool(i % 2) for i, s in found.items())
