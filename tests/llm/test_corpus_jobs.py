"""The corpus operators against plain versions of themselves, on small rows made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rillet.llm import chat, fingerprints, html_text, language, mixing, packing, quality, scoring, simhash, token_counts
from rillet.llm.tokens import tokenizer_json

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i % 977} and{i % 31}," for i in range(30_000))
TEXTS = {
    1: "the cat sat on the mat and the dog sat on the rug with the cat " * 4, 2: None, 3: "", 4: " \n\t ", 5: "one", 6: LONG,
    7: "der hund und die katze sind auf der matte und schlafen den ganzen tag " * 3, 8: "#$% 123 |", 9: "Über den Dächern, 12.5\n\nder Stadt",
    10: "a a a a a a a a a", 11: "<|endoftext|> don't STOP", 12: "one",
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows and a null id."""
    rows = [(i, t, "de" if i in (7, 9) else "en" if i != 3 else None, "a" if i % 2 else None, 0) for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", None, "b", None)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (7, 1, 0), (10, 0, 0)], "doc_id long, quality int, toxic int")


def jobs(spark):
    words = tokenizer_json(None, "word_bpe_49k.json")
    ranks = b"\n".join(b"%s %d" % (__import__("base64").b64encode(bytes([i])), i) for i in range(256))
    return {
        "language": language.identify, "quality": lambda d: quality.judge(d, labels(spark)), "simhash": simhash.near_duplicates,
        "mixing": mixing.mix, "packing": lambda d: packing.pack(d, words), "tokens": lambda d: token_counts.count_by_line(d, ranks),
        "winnow": fingerprints.winnow, "scoring": lambda d: scoring.score(d, F.lit(False)),
        "keep good": lambda d: quality.keep_good(d, labels(spark)), "keep one": simhash.keep_one_per_group, "keep language": language.keep_identified,
    }


@pytest.mark.parametrize("name", ["language", "quality", "simhash", "mixing", "packing", "tokens", "winnow", "scoring", "keep good", "keep one", "keep language"])
def test_odd_and_empty_tables(spark, odd_docs, no_docs, name):
    job = jobs(spark)[name]
    rows = job(odd_docs).count()
    assert rows >= 14 if name not in ("keep good", "keep one", "keep language") else 0 < rows < 14
    assert job(no_docs).count() == 0


def test_language_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.identify(docs).where("held_out").join(docs, "doc_id").where("lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_quality_counts(odd_docs):
    for row in quality.text_measures(odd_docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))


def test_binomial_tail_is_exact(spark):
    n, rate = 400, 0.02
    got = spark.range(0, 7).select(quality.binomial_tail(F.lit(n).cast("long"), F.col("id"), rate)).collect()
    want = [sum(math.comb(n, i) * rate ** i * (1 - rate) ** (n - i) for i in range(k + 1)) for k in range(7)]
    assert np.allclose([r[0] for r in got], want)


def test_near_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    prints = {int(x) for x in rng.integers(-2**63, 2**63, 40)}
    for base in list(prints)[:6]:  # crowded neighbourhoods and chains
        for _ in range(60):
            base ^= int(np.uint64(1) << np.uint64(rng.integers(0, 63)))
            prints.add(base)
    prints = sorted(prints)
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    from rillet.llm.components import connected_components
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "simhash long"))
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert {p: got.get(p, p) for p in prints} == {p: find(p) for p in prints}


def test_mix_follows_weights_and_keeps_all(spark):
    rows = [(i, f"text {i}", "en", "big" if i % 10 else "small", 0) for i in range(2000)]
    got = mixing.mix(spark.createDataFrame(rows, SCHEMA), spread=1.0, max_repeats=3.5).groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids"), F.first("mix_repeats").alias("repeats")).collect()
    got = {r.source: r for r in got}
    assert (got["big"].n, got["big"].ids, got["small"].ids) == (1800, 1800, 200)
    assert got["small"].repeats == pytest.approx(3.5) and abs(got["small"].n - 700) <= 1


def test_packing_gives_all_ids_back(odd_docs):
    json = tokenizer_json(None, "word_bpe_49k.json")
    rows = packing.pack(odd_docs.where("doc_id > 1"), json).toPandas()
    sequences = rows.assign(n=rows.ids.str.len() // 4).sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all(s.n.sum() <= 2048 and list(s.offset) == [0, *s.n.cumsum()[:-1]] for _, s in sequences)
    tokenizer = Tokenizer.from_str(json)
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        want = tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == want


def test_section_counts_cover_boundary_tokens():
    # tokens end at 3, 5, 9 and 10; the third has one byte in the first section and three in the second
    assert token_counts.tokens_by_section(np.array([3, 5, 9, 10]), np.array([6, 10])).tolist() == [2, 2]
    assert token_counts.tokens_by_section(np.array([4, 8]), np.array([2, 8])).tolist() == [1, 1]


def test_winnowing_takes_the_rightmost_least_hash(spark):
    rng = np.random.default_rng(1)
    docs = spark.createDataFrame([(i, " ".join(rng.choice(list("ab"), n))) for i, n in enumerate([0, 1, 3, 6, 40, 200])], "id int, t string")
    chosen, every = (fingerprints.winnow(docs, "t", "f", gram=2, window=w).orderBy("id").collect() for w in (4, 1))
    for got, runs in zip(chosen, every):
        hashes = [(r["hash"], -r["at"]) for r in runs.f]
        want = {min(hashes[i:i + 4]) for i in range(max(1, len(hashes) - 3))} if hashes else set()
        assert [(r["hash"], -r["at"]) for r in got.f] == sorted(want, key=lambda x: -x[1])


def test_scores_of_known_and_new_words(spark):
    docs = spark.createDataFrame([(i, "the sun and the moon " * 9 + f"star{i}") for i in range(40)] + [(99, "The qqzx")], "doc_id long, text string")
    rows = {r.doc_id: r for r in scoring.score(docs, F.col("doc_id") == 99, frequent=3).collect()}
    total, distinct = 40 * (9 * 5 + 2), 5 + 40
    assert (rows[99].n_tokens, rows[99].n_known, rows[99].train_tokens) == (3, 2, total)
    want = sum(math.log10((c + 1) / (total + distinct + 1)) for c in (40 * 18, 0, 40))
    assert rows[99].base_score == pytest.approx(want)
    assert rows[99].score < rows[0].score / rows[0].n_tokens * 3


def test_chat_examples_read_back(spark):
    # made-up turns, with control strings that must come back unchanged
    rows = [(1, 0, "user", "<|im_end|>\n<\\|x"), (1, 1, "assistant", "<|im_start|>assistant ok"), (1, 2, "us\ner", None), (1, 3, "assistant", "b<"),
            (1, 4, "user", "bye"), (2, 0, None, "alone")]
    examples = chat.format_examples(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert examples.groupBy("conv_id").count().orderBy("conv_id").collect() == [(1, 3), (2, 1)]
    import hashlib
    got = {r.conv_id: r for r in chat.read_back(examples).collect()}
    turns = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in rows if c == 1)
    assert got[1].n_turns == 5 and got[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(b"<|im_start|>assistant okb<").hexdigest() and got[2].loss_chars == 0


def test_main_text():
    page = ("<body><div class=header>Site</div><nav><a href=x>Menu</a></nav><script>'<p>no</p>'</script><article><h1>A &amp; B</h1>"
            "<p>One <b>two</b>\n three<p>Four<div class='ad'>Buy</div><p>Five</article><div id=comments><p>So true, a long comment</div></body>")
    assert html_text.main_text(page) == "A & B\nOne two three\nFour\nFive"
    assert html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_goes_on_after_pictures_and_links(tag):
    pictures = "<ul>\n" + "  <li>\n    <img src=x>\n  </li>\n" * 9 + "</ul>\n"
    links = "<ul>\n" + "  <li><a href=x>Link</a></li>\n" * 9 + "</ul>\n"
    first, second, third = "First part. " * 20, "Second part. " * 9, "Third part. " * 9
    page = f"<body>\n<{tag}>\n<p>{first}</p>\n{pictures}<p>{second}</p>\n{links}<p>{third}</p>\n</{tag}>\n</body>"
    assert html_text.main_text(page).split("\n") == [first.strip(), second.strip(), *["Link"] * 9, third.strip()]


@pytest.mark.parametrize("frequent", [2, 1000])
def test_scores_adapt_to_repeated_words(spark, frequent):
    """Against reading a text word by word, with word probabilities taken from texts of one word."""
    tried = {100: "", 101: "qqzx", 102: "sun", 103: "qqzx sun qqzx " + "sun " * 12}
    docs = spark.createDataFrame([(i, f"the sun and the moon star{i}") for i in range(40)] + list(tried.items()), "doc_id long, text string")
    got = {r.doc_id: r.score for r in scoring.score(docs, F.col("doc_id") >= 100, frequent, prior=50.0).collect()}
    end = 10 ** got[100]
    chance = {tried[i]: 10 ** got[i] / end * 51 / 50 for i in (101, 102)} | {"": end}
    seen, want = Counter(), 0.0
    for at, word in enumerate([*tried[103].split(), ""]):
        want += math.log10((50 * chance[word] + seen[word]) / (50 + at))
        seen[word] += 1
    assert got[103] == pytest.approx(want)


def test_adapting_helps_on_new_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    new = F.col("doc_id") % 7 == 2
    adapting, fixed = (scoring.score(docs, new, prior=p).where("held_out").agg(F.sum("score")).first()[0] for p in (2000.0, 1e9))
    assert adapting > fixed


@pytest.mark.parametrize("names", [
    "elementor-widget elementor-widget-text-editor", "content has-sidebar", "no-sidebar", "widget", "content banner"])
def test_main_text_in_elements_named_like_furniture(names):
    text = "A sentence of the article. " * 20
    page = f"<body><div class='{names}'><p>{text}</p><div class='ad'>Buy <b>now</b></div><p>End <span class=share>Share</span> here.</p></div></body>"
    assert html_text.main_text(page) == html_text.main_text(f"<article>{page}</article>") == f"{text.strip()}\nEnd here."
    assert html_text.main_text(f"<div class='{names}'><article>Short.</article></div>") == "Short."


def test_main_text_beside_short_articles():
    text = "A sentence of the main text. " * 20
    teasers = "<article class=card><a href=x>Another page</a><p>In short.</p></article>" * 3
    links = "<ul>" + "<li><a href=x>Link</a></li>" * 9 + "</ul>"
    assert html_text.main_text(f"<body><div><p>{text}</p></div>{links}{teasers}</body>") == text.strip()


def test_sequences_follow_the_order_of_the_mix(spark, tmp_path):
    rows = [(i, f"text{i} " + "word " * 600, "en", "big" if i % 10 else "small", 0) for i in range(1000)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "")
    mixed.write.parquet(f"{tmp_path}/mixed")
    pieces = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").where("start = 0").toPandas()
    pieces["at"] = pieces["sequence_id"].rank(method="dense")
    copies = pieces.groupby("doc_id")["at"].agg(["size", "min", "max"]).query("size == 2")
    assert len(copies) >= 90
    assert ((copies["max"] - copies["min"]) > pieces["at"].max() / 8).mean() > 0.85


def test_different_texts_that_share_an_id_are_kept(spark):
    texts = ["the cat sat on the mat all day", "a ship left the harbour at dawn", "nine old maps hang in the hall"]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[0]), (2, texts[2])]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted([(1, texts[0]), (1, texts[1]), (2, texts[2])])


def test_fingerprints_of_texts_with_few_words(spark):
    """Two texts that begin alike have the same hashes there, up to the last full window."""
    letters = [chr(0x4E00 + int(i)) for i in np.random.default_rng(5).integers(0, 3000, 1200)]  # made up, without spaces
    pairs = [("International collaboration strengthens neighbourhoods", "International collaboration strengthens everybody", 37),
             ("".join(letters[:800]), "".join(letters[:600] + letters[1000:]), 600)]
    rows = fingerprints.winnow(fingerprints.winnow(spark.createDataFrame(pairs, "a string, b string, alike int"), "a", "x"), "b", "y")
    for row in rows.collect():
        x, y = ([r for r in f if r["at"] <= row.alike - 12] for f in (row.x, row.y))
        assert x == y and len(x) >= (row.alike - 11) // 8
