"""Trained operators and the tokenizer on small made-up texts."""

import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm import bpe, html_text, language, licences, quality, toxicity

ODD = [None, "", " \n ", "one", "1234 !!", "x" * 50_000]
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
RANKS = bpe.load_ranks(VOCABULARY)
REFERENCE = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
ENCODER = bpe.Encoder(RANKS)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])) | st.text("ab 's\n²٣é"), max_size=4))
def test_tokens_equal_those_of_the_reference_encoder(texts):
    assert [x.tolist() for x in ENCODER.encode(texts)] == [REFERENCE.encode_ordinary(t) for t in texts]


def test_encoding_round_trip(make_docs):
    docs = make_docs([*ODD, "Grüße, 東京! it's 12\t\n"])
    encoded = bpe.encode_documents(docs, VOCABULARY)
    back = encoded.select("text", bpe.decode(F.col("token_ids"), RANKS).alias("data")).collect()
    assert all(bytes(r.data).decode() == (r.text or "") for r in back) and len(back) == len(ODD) + 1


def sentences(letters, n, seed):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(12)) for _ in range(n)]


def test_languages_are_told_apart(make_docs):
    texts = sentences("aeiountr", 60, 1) + sentences("éàçuloes", 60, 2) + ODD
    docs = make_docs(texts, {i: "xa" if i < 60 else "xb" for i in range(120)})
    model = language.train(docs, F.col("doc_id") % 2 == 0)
    found = {r.doc_id: r.f for r in docs.select("doc_id", language.identify(F.col("text"), model).alias("f")).collect()}
    assert sum(found[i].lang == ("xa" if i < 60 else "xb") for i in range(1, 120, 2)) >= 57
    assert [found[i].lang for i in (120, 121, 122, 124)] == ["und"] * 4
    assert language.keep_identified(docs, model).columns == docs.columns
    nothing = language.train(docs.limit(0), F.lit(True))
    assert language.keep_identified(docs, nothing).count() == 0


@pytest.mark.parametrize("size", [2, 250])
def test_language_stage_keeps_known_languages_of_any_length(spark, make_docs, size):
    texts = [t[:n] for t in sentences("aeiountr", size, 6) + sentences("éàçuloes", size, 7) for n in (3, 40)]
    docs = make_docs(texts + ["12 %", "", None], {i: "xa" if i < 2 * size else "xb" for i in range(0, 4 * size, 3)})
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(range(4 * size))


def test_quality_rules_reject_shouting(spark, make_docs):
    good = sentences("aeiountr", 80, 3)
    docs = make_docs(good + [t.upper() + "!!" for t in good] + ODD)
    labels = spark.createDataFrame([(i, int(i < 80), 0) for i in range(160)] + [(5, None, None), (None, 1, 1)],
                                   "doc_id bigint, quality int, toxic int")
    model = quality.train(docs, labels, F.col("doc_id") % 2 == 0)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    assert sum((scores[i] >= 0.5) == (i < 80) for i in range(1, 160, 2)) >= 78
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 166
    assert quality.keep_good(docs, quality.train(docs, labels.limit(0), F.lit(True))).count() == 166


def test_fuzzy_lexicon_counts_edits():
    lexicon = toxicity.FuzzyLexicon(["grumbly", "snarf", "blob"])
    found = {w: lexicon.edits(w) for w in ("grumbly", "grumblyish", "grumbl", "grambly", "grrumbly", "snrf", "blob", "blub", "tree")}
    assert found == {"grumbly": 0, "grumblyish": 0, "grumbl": 1, "grambly": 1, "grrumbly": 1, "snrf": 1,
                     "blob": 0, "blub": 9, "tree": 9}


def test_toxicity_sees_misspelling_and_quotation(spark, make_docs):
    # "grumbly" stands for an insult in these made-up texts.
    plain = sentences("aeiountr", 120, 4)
    texts = [f"{t} you grumbly one {t}" if i % 3 == 0 else f'{t} he said "grumbly" then {t}' if i % 3 == 1 else t
             for i, t in enumerate(plain)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id bigint, toxic int")
    model = toxicity.ToxicityModel(["grumbly"])
    x = model.features(texts)
    assert x[0].tolist() == [1, 0, 0, 0] and x[1].tolist() == [0, 0, 1, 0] and not x[2].any()
    assert model.features(["you grumbli one", None]).tolist() == [[0, 1, 0, 0], [0, 0, 0, 0]]
    docs = make_docs([t for t in texts] + ODD)
    for usable in (labels, labels.where("doc_id % 3 <> 1")):  # with and without clean documents that quote it
        trained = toxicity.train(docs, usable, F.lit(True))
        assert trained.stems == ["grumbly"] and trained.score([texts[0]])[0] > 0.5 > trained.score([texts[2]])[0]
    trained = toxicity.train(docs, labels, F.lit(True))
    assert (trained.score(texts[1::3]) < 0.5).all() and (trained.score(texts[::3]) > 0.5).all()
    assert (toxicity.train(docs, labels.limit(0), F.lit(True)).score(ODD) < 0.5).all()


@pytest.mark.parametrize("text, quoted", [
    ("you are a grumbly and i do not like you", False), ("you're a grumbly and i don't like you", False),
    ('he said "grumbly" then', True), ('"one" you grumbly "two"', False), ('"all of it is grumbly, yes"', True),
    ("the dogs' grumbly and the cats' food", False), ("« grumbly » x", False), ("«grumbly»", True), ("„so grumbly“", True),
    ("he said it. you grumbly", False), ("she called him grumbly", True), ('"never closed grumbly', False),
    ("'grumbly' isn't nice", True), ('a 5" grumbly 6" b', False), ('"open\ngrumbly"', False),
])
def test_quotation_is_told_from_abuse(text, quoted):
    assert dict(toxicity.word_uses(text))["grumbly"] == quoted


def test_lexicon_equals_plain_edit_distance():
    def distance(stem, word):
        """Fewest edits between the stem and any beginning of the word."""
        row = list(range(len(word) + 1))
        for i, letter in enumerate(stem, 1):
            above, row = row, [i]
            for j, own in enumerate(word, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (own != letter)))
        return min(row)

    rng = random.Random(9)
    stems = ["".join(rng.choices("abc", k=rng.randint(4, 10))) for _ in range(6)]
    lexicon = toxicity.FuzzyLexicon(stems)
    for _ in range(3000):
        word = "".join(rng.choices("abc", k=rng.randint(1, 12)))
        near = [d for s in stems if (d := distance(s, word)) <= toxicity.edits_allowed(s)]
        assert (lexicon.edits(word) < 9) == bool(near), word


def test_licences_are_named_and_prose_is_not():
    model = licences.fit(sentences("aeiountr", 300, 5) + ["the terms of this version are free to any person"] * 5)
    for family, templates in licences.TEXTS.items():
        assert all(model.classify(t)[0] == family for t in templates), family
    assert model.classify("Please read the terms of the work, version two.") is None
    assert model.classify("") is None


PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div class="cookie">We use cookies.</div><article><h1>Real &amp; title</h1><p>First  <b>bo</b>ld para\n here.</p>
<div class="ad">Buy now</div><p>Short.</p><form><p>Subscribe</p><input></form><ul><li>One</li><li>Two</li></ul>
<section class="comments"><p>I liked this article a lot and will be back for more.</p></section></article>
<aside><p>Other</p></aside><script>var t="</p>";</script><footer>&copy; us</footer></body></html>"""


@pytest.fixture(scope="module")
def page_model():
    return html_text.train(html_text.example_pages())


def test_main_text_leaves_out_the_rest(page_model):
    assert html_text.main_text(PAGE, page_model) == "Real & title First bold para here. Short. One Two"
    assert [html_text.main_text(p, page_model) for p in (None, "", "<", "<!-- ", "<nav>a</nav>")] == [""] * 2 + [
        html_text.main_text("<", page_model), "", ""]


def test_blocks_of_new_pages_are_labelled_right(page_model):
    wrong = total = 0
    for page in html_text.example_pages(100, seed=77):
        read = html_text.blocks(page)
        truth = [int(block.element.marked) for block in read]
        wrong += sum(a != b for a, b in zip(truth, page_model.decode(html_text.features(read))))
        total += len(read)
    assert wrong < 0.02 * total
