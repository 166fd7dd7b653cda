"""The document jobs on small rows, odd ones included, against plain versions of the same rules."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from bazaar.llm import language, language_model, near_duplicates, packing, pieces, quality, secrets, substrings, toxicity, vectors

SCHEMA = "doc_id long, text string, lang string, source string, chunk string, kept string"
PASSAGE = " ".join(f"shared{i}" for i in range(50))
OWN = " ".join(f"own{i}" for i in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    # Made up for the test: copies, a passage in two texts, a null and an empty text, a null id, clashing column names.
    rows = [(1, OWN, "en", "a"), (2, OWN, "en", "b"), (3, OWN + " end", "en", "a"), (4, f"start {PASSAGE} one", None, "a"),
            (5, f"other {PASSAGE} two", "fr", None), (6, None, None, None), (7, "", "en", "a"), (None, "no id here", "en", "a"), (8, " \n\t ", "en", "b")]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_repeated_passages_are_removed(docs):
    got = {r["row"]["doc_id"]: r for r in substrings.remove_repeats(docs).collect()}
    assert got[4]["n_removed"] == 50 and got[4]["kept"] == "start one"
    assert got[4]["kept_sha256"] == hashlib.sha256(b"start one").hexdigest()
    assert got[1]["n_removed"] == 60 and got[3]["kept"] == "end"
    assert (got[6]["n_words"], got[6]["n_removed"], got[7]["n_removed"]) == (0, 0, 0)
    assert substrings.without_repeats(docs).columns == docs.columns


def test_near_copies_form_groups(docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got[1] == (56, 1) and got[2] == (56, 1) and got[3] == (57, 1)
    assert got[6] == (0, 6) and got[7] == (0, 7) and got[8] == (0, 8) and got[4][1] == 4
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 4, 6, 7, 8, None}


def test_groups_match_a_comparison_of_all_pairs(spark):
    # Made up for the test: families of texts that differ in a few words, all with a long common part.
    rng = random.Random(3)
    texts = {}
    for family in range(4):
        base = [f"common{i}" for i in range(60)] + [f"f{family}w{i}" for i in range(90)]
        for member in range(15):
            words = list(base)
            for at in rng.sample(range(150), rng.randrange(5)):
                words[at] = f"changed{rng.random()}"
            texts[family * 15 + member] = words
    sets = {i: {tuple(w[a:a + 5]) for a in range(len(w) - 4)} for i, w in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(rows).collect()} == root


def test_one_row_stays_of_copies_with_one_id_or_none(spark):
    # Made up for the test: rows whose id repeats or is missing.
    rows = spark.createDataFrame([(2, OWN), (2, OWN), (None, OWN), (None, PASSAGE), (None, PASSAGE), (3, "alone")], "doc_id long, text string")
    assert Counter(map(tuple, near_duplicates.keep_one_per_group(rows).collect())) == Counter([(2, OWN), (None, PASSAGE), (3, "alone")])


def test_links_inside_a_dense_region_are_found(spark):
    # Made up for the test: texts from one template, too different to be links, and among them pairs that are.
    rng = random.Random(4)
    template = [f"common{i}" for i in range(60)]
    own = lambda i, n: [f"t{i}w{k}" for k in range(n)]
    texts = {i: template + own(i, 10) for i in range(600)}
    for i in range(0, 80, 2):
        texts[i + 1] = template + own(i, 5) + own(i + 1, 5)
    rows = [(i, " ".join(w)) for i, w in texts.items()]
    rng.shuffle(rows)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i - i % 2 if i < 80 else i for i in texts}


@pytest.fixture(scope="module")
def family(spark):
    # Made up for the test: copies of one text with a few changed words each. Many are too far from each other to be links.
    rng = random.Random(5)
    texts = []
    for _ in range(300):
        words = [f"w{i}" for i in range(150)]
        for at in rng.sample(range(150), rng.randrange(8)):
            words[at] = f"changed{rng.random()}"
        texts.append(" ".join(words))
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_grouping_near_copies_takes_few_jobs(spark, family):
    spark.sparkContext.setJobGroup("near copies", "")
    try:
        near_duplicates.near_duplicate_groups(family).collect()
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("near copies"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs < 180


def test_pairs_compared_grow_with_the_number_of_copies(family, monkeypatch):
    pairs, settle = [], near_duplicates.settle

    def counted(df):
        done = settle(df)
        if {"a", "b"} <= set(done.columns):
            pairs.append(done.count())
        return done

    monkeypatch.setattr(near_duplicates, "settle", counted)
    near_duplicates.near_duplicate_groups(family).collect()
    assert 0 < sum(pairs) < 5 * 300


def test_measures_match_a_plain_count(spark, docs):
    text = "a b c d e f g h i a b c d e f g h\nx | $5\nx | $5\n\n"
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(20, text)], "doc_id long, text string"))
    m = {r["doc_id"]: r["m"] for r in quality.measure(rows).select("row.doc_id", "m").collect()}
    assert (m[20]["n_words"], m[20]["n_repeat_words"], m[20]["n_symbols"], m[20]["n_dup_lines"]) == (23, 16, 4, 1)
    assert m[6]["n_words"] == m[7]["n_words"] == m[8]["n_words"] == 0


def test_cutoffs_need_proof(spark):
    row = "struct<n_words:long,n_repeat_words:long,band:int,symbols_per_word:double,capitals_per_char:double,repeated_words:double,duplicate_lines:double>"
    def fit(n):
        rows = [(i, (50, 0, 0, 2.6 if i % 10 == 0 else 0.0, 0.0, 0.0, 0.0)) for i in range(n)]
        labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(n)], "doc_id long, quality int")
        return quality.fit_cutoffs(spark.createDataFrame(rows, f"doc_id long, m {row}"), labels)
    assert fit(1000) == {(0, "symbols_per_word"): 2.0}
    assert fit(100) == {}


def test_secrets_need_a_single_owner(spark):
    token = "aB3dE5gH7jK9mN1pQ3sT5vW7x"  # made up for the test
    rows = [(1, f"see {token}", "a"), (2, f'Token = "{"z" * 12}" AKIA{"A" * 14}', "a"), (3, "password=short", "a"), (4, None, None)]
    found = lambda rows: {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found(rows) == {1: [(3, 4, 29)], 2: [(0, 0, 21), (1, 23, 41)], 3: [], 4: []}
    assert found([*rows, (5, token, "b")])[1] == []
    clean = secrets.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"]: r["text"] for r in clean.collect()} == {1: "see [SECRET]", 2: '[SECRET]" [SECRET]', 3: "password=short", 4: None}


def test_packing_is_gapless_and_tight(docs):
    lengths = {n: 3 + n % 5 for n in range(1, 1025, 7)}
    runs = packing.plan_sequences(lengths)
    seats = sorted((s + i, at, n) for n, _, c, s, at in runs for i in range(c))
    fill: dict[int, int] = {}
    for sequence, at, n in seats:
        assert at == fill.get(sequence, 0)
        fill[sequence] = at + n
    assert max(fill.values()) <= 1024 and len(seats) == sum(lengths.values())
    assert len(fill) <= 1.02 * sum(n * c for n, c in lengths.items()) / 1024 + 1
    assert packing.pack_documents(docs).count() == docs.count()


def test_medium_pieces_fill_sequences():
    assert sum(c for _, _, c, _, at in packing.plan_sequences({200: 1000}) if at == 0) == 200
    lengths = {n: 20 + n % 7 for n in range(129, 301)}
    used = sum(c for _, _, c, _, at in packing.plan_sequences(lengths) if at == 0)
    assert used <= 1.02 * sum(n * c for n, c in lengths.items()) / 1024 + 1


def test_ids_equal_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as f:
        encoder = packing.byte_level_encoder(f.read())
    for text in ["", "It's 12  spaces\n\n\tand Ünïcode 漢字 \U0001f600", "a<|endoftext|>b", "x" * 3000]:
        assert list(encoder.encode(text, allowed_special="all")) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_very_long_white_space_is_packed(spark):
    # Made up for the test: white space of two million characters.
    rows = [(1, "a" + " " * 2_000_000 + "b"), (2, "word " * 3000), (3, "short")]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    size = Counter()
    for r in got:
        size[r["doc_id"]] += r["length"]
    assert (size[1], size[2], size[3]) == (2_000_002, 3002, 2)
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in got)
    ends = {}
    for sequence, at, length in places:
        assert at == ends.get(sequence, 0)
        ends[sequence] = at + length
    assert max(ends.values()) <= 1024


def test_near_copies_of_different_texts_with_one_id_are_linked(spark):
    # Made up for the test: two texts share an id, and each has a near copy.
    rows = [(5, OWN), (5, PASSAGE), (7, OWN + " end"), (8, PASSAGE + " end"), (None, PASSAGE + " more")]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in got) == Counter([(5, 5), (5, 5), (7, 5), (8, 5), (None, 5)])


def test_segmentation_varies_and_decodes():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    text = "Hello  the wörld\n\tx 漢字 ▁a▁▁ \U0001f600 internationalisation of everything "
    ids = [pieces.PieceCoder(model, seed, 0.3).encode(text) for seed in range(6)]
    coder = pieces.PieceCoder(model)
    assert len({tuple(i) for i in ids}) > 1 and all(coder.decode(i) == text for i in ids)
    assert coder.decode(coder.encode("")) == ""

    import sentencepiece
    library, plain = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceCoder(model, dropout=0.0)
    for text in ["Hello wörld, internationalisation: everything!", "x" * 500, "(a1,b2)=c3;\n\nnew"]:
        assert plain.encode(text).tolist() == library.encode(text)


def test_a_frequent_word_is_cut_in_many_ways():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        coder = pieces.PieceCoder(f.read())
    texts = ["international " * 20] * 50
    ids = coder.encode_all(texts, [*range(50)])
    assert all(coder.decode(i) == t for i, t in zip(ids, texts)) and len({tuple(i) for i in ids}) == 50
    assert [i.tolist() for i in ids] == [i.tolist() for i in coder.encode_all(texts, [*range(50)])]


def test_every_row_is_segmented(docs):
    got = {r["doc_id"]: r for r in pieces.segment(docs).collect()}
    assert len(got) == docs.count() and all(r["lossless"] for r in got.values())
    assert got[6]["ids"] is None and len(got[1]["ids"]) > 60


def test_languages_and_rejection():
    samples = [(f"the thing with that {i}", "en") for i in range(40)] + [(f"der das nicht und {i}", "de") for i in range(40)]
    model = language.train([(language.features_of(text), lang) for text, lang in samples])
    import pandas as pd
    got = language.identify(pd.Series(["that is the thing", "und nicht der", None, "12 34", "", "\u00bd \u00b2"]), model)
    assert list(got["lang_pred"]) == ["en", "de", "und", "und", "und", "und"] and list(got["score"][2:]) == [0, 0, 0, 0]


def test_languages_are_learned_from_whole_texts(spark):
    # Made up for the test: the words that tell the languages apart stand only at the end of long texts.
    own = {"en": "the thing with that ", "de": "der das nicht und "}
    rows = [(i, "1 2 3 4 5 6 7 8 9 " * 300 + own[lang] * 200, lang) for i, lang in enumerate(["en", "de"] * 20)]
    sample = language.labelled_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    model = language.train(sample)
    assert len(sample) == 40 and all(model.languages[model.probabilities(*features).argmax()] == lang for features, lang in sample)


def test_disguised_words_are_restored(spark):
    # Made up for the test: disguised insults, and plain words with their letters.
    plain = "the house you kill with shit from fool asshole loser idiot clown called it what tall will still look good"
    letters = toxicity.letter_model(spark.createDataFrame([(plain,)] * 5, "text string"))
    for disguised, word in {"1d10t": "idiot", "cloooown": "clown", "ki11": "kill", "sh17": "shit", "foool": "fool", "asssshole": "asshole", "l000ser": "loser"}.items():
        assert word in toxicity.words_of(f"The {disguised}!", letters), disguised
    assert {"you", "idiot"} <= toxicity.words_of("see, y o u i d i o t !", letters)
    assert toxicity.words_of("", letters) == set()


def test_toxicity_is_learned_from_every_labelled_text(spark):
    # Made up for the test: more labelled texts than fit a small sample, two copies, and texts without a label.
    docs = spark.range(60_003).selectExpr("id AS doc_id", "concat('text ', least(id, 60001)) AS text")
    labels = spark.range(60_003).selectExpr("id AS doc_id", "if(id = 7, NULL, cast(id % 2 = 0 OR id > 60000 AS int)) AS toxic")
    got = toxicity.labelled_texts(docs.unionByName(spark.createDataFrame([(70_000, "no label"), (3, None)], "doc_id long, text string")), labels)
    assert got.count() == 60_001 and got.filter("text IN ('no label', 'text 7')").isEmpty()


def test_backoff_scores_match_plain_counts_and_sum_to_one(spark):
    train = ["a b a c", "A b b", "c a b d", None, "a a"] + ["x y"] * 9
    probes = ["a", "d a", "y x new", "", None]
    rows = [(i, False, t) for i, t in enumerate(train)] + [(100 + i, True, t) for i, t in enumerate(probes)]
    got = {r["doc_id"]: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")).collect()}

    tokens = lambda t: [*(t or "").lower().split(), ""]
    words, pairs = Counter(), Counter()
    for t in train:
        words.update(tokens(t))
        pairs.update(zip(["", *tokens(t)], tokens(t)))
    total = sum(words.values())
    times = lambda c: [sum(v == r for v in c.values()) for r in range(1, 7)]
    model = language_model.Backoff.fit([total, len(words), *times(words)], [total, len(pairs), *times(pairs)])
    one = lambda w: float(model.word(np.array([words[w]]))[0])

    def after(h, w):
        seen = [v for g, v in pairs if g == h]
        kept = sum(float(model.discounted(np.array([pairs[h, v]]), model.pair_factors)[0]) for v in seen)
        return float(model.after(*(np.array([x]) for x in (pairs[h, w], words[h], kept, sum(map(one, seen)), one(w))))[0])

    unseen = 1 - sum(map(one, words))
    for h in words:
        assert sum(after(h, w) for w in words) + after(h, "new") * unseen / one("new") == pytest.approx(1)
    for i, t in [*enumerate(train), *((100 + i, t) for i, t in enumerate(probes))]:
        r, ws = got[i], tokens(t)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(words[w] > 0 for w in ws), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in ws))
        assert r["score"] == pytest.approx(sum(math.log10(after(h, w)) for h, w in zip(["", *ws], ws)))


def test_vectors_link_by_cosine(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [1.0, 0.0]), (8, [None, 1.0])]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 7: (2, 1), **{i: (0, i) for i in (3, 4, 5, 6, 8)}}


def test_links_across_many_lists(spark):
    # Made up for the test: families of vectors around random directions, indexed in about a hundred lists.
    rng = np.random.default_rng(6)
    base = np.repeat(rng.normal(size=(400, 16)), 5, axis=0)
    x = base + rng.normal(size=base.shape) * 0.22
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in vectors.vector_groups(rows, per_list=20).collect()}
    found = np.array([got[i]["n_links"] for i in range(len(x))])
    wanted = near.sum(axis=1) - 1
    assert (found <= wanted).all() and found.sum() >= 0.97 * wanted.sum() > 0
    pairs = np.argwhere(np.triu(near, 1)).tolist()
    assert np.mean([got[a]["component_id"] == got[b]["component_id"] for a, b in pairs]) >= 0.97


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert substrings.without_repeats(none).count() == near_duplicates.keep_one_per_group(none).count() == packing.pack_documents(none).count() == 0
    assert secrets.redact_secrets(none).count() == 0 and language.labelled_sample(none) == []
    assert language_model.score_texts(none.selectExpr("doc_id", "false AS held_out", "text")).count() == 0
    assert vectors.vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_good_documents_stay(spark):
    # Made up for the test: plain texts, short and repetitive ones, and labels as text ids would come.
    plain = " ".join(f"word{i}" for i in range(40))
    rows = spark.createDataFrame([(1, plain), (2, "too short"), (3, "again and " * 50), (4, None), (None, plain), (1, plain)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1)], "doc_id long, quality int")
    assert Counter(r["doc_id"] for r in quality.keep_good(rows, labels).collect()) == Counter([1, 1, None])
    assert quality.keep_good(rows.limit(0), labels.limit(0)).count() == 0
