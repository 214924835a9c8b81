"""Corpus operators against plain brute-force versions on small tables that hold odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from galeforce.llm import exact_dedup, secret_scan, toxicity
from galeforce.llm.components import connected_components
from galeforce.llm.decontamination import benchmark_overlap, greedy_tiles
from galeforce.llm.html_text import extract_main_text
from galeforce.llm.near_dedup import bands_for, near_duplicates
from galeforce.llm.packing import binary_lengths, pack_documents
from galeforce.llm.quality import score_quality, train_quality
from galeforce.llm.token_files import token_round_trip
from galeforce.llm.url_rules import judge_urls

ODD = [None, "", " \t\n ", "one", "  two  spaces \n here", "ÄÖ é 漢字   x", "<|endoftext|> a", "a <|endoftext|> b<|endoftext|>", "word " * 30_000]


def invented_words(rng, n):
    return ["".join(rng.choice(["ka", "lo", "mi", "ru", "te"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def rows_of(df, *key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in df.collect()}


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates_match_brute_force(documents):
    texts = ODD + ["a b", "a\n\tb", "a  b", "a b ", "", "x"] * 3
    got = rows_of(exact_dedup.exact_duplicates(documents(texts)), "doc_id")
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, text in enumerate(norm):
        same = [j for j, other in enumerate(norm) if other == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (same[0], len(same), i == same[0])
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("n", [0, 1, 2, 50, 20_000])
def test_fuse_filter_holds_all_its_keys_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, 2 * n + 1000, dtype=np.uint64)
    built = exact_dedup.build_filter(np.unique(keys[:n]))
    assert exact_dedup.may_contain(built, keys[:n]).all()
    assert exact_dedup.may_contain(built, keys[n:]).mean() < 0.02


def near_truth(texts):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(table))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[r] == r for r in root):
            break
    return sets, root


def test_near_duplicates_match_brute_force(documents):
    rng = random.Random(3)
    texts = list(ODD)
    for _ in range(6):
        words = invented_words(rng, 150)
        for edits in (0, 1, 1, 2, 3, 5):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    sets, root = near_truth(texts)
    got = rows_of(near_duplicates(documents(texts)), "doc_id")
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_pipeline_drops_copies_from_four_fifths_on(spark, documents):
    words = [f"w{i}" for i in range(204)]  # 200 runs of five words
    changed = {n: [w + "x" if i in range(10, 10 * n + 1, 10) else w for i, w in enumerate(words)] for n in (4, 5)}
    kept = [corpus_pipeline.drop_near_duplicates(spark, documents([" ".join(words), " ".join(x)]), "").count()
            for x in changed.values()]
    assert kept == [1, 2]  # 180 of 220 runs in common, then 175 of 225
    assert all((1 - (p / 100) ** 5) ** bands_for(p) < 1e-5 for p in (50, 80, 85, 100))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, x) for x in range(200, 260)] + [(5, 5), (7, None)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = rows_of(connected_components(df), "node")
    assert all(got[i].root == 100 for i in range(101, 141)) and all(got[i].root == 7 for i in range(200, 260))


def test_token_files_round_trip(documents):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    got, start = rows_of(token_round_trip(documents(ODD), tokenizer("byte_bpe_50k.json"), 0, 64), "doc_id"), 0
    for i, text in enumerate(ODD):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packed_pieces_join_to_the_documents(documents):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = pack_documents(documents(ODD), tokenizer("word_bpe_49k.json"), 2).collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    for i, text in enumerate(ODD):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.tokens) for r in own), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length in (1 << np.arange(13)) and r.doc_tokens == len(ids) for r in own)
    assert binary_lengths(9000, 4096) == [4096, 4096, 512, 256, 32, 8]


def test_an_encoder_forgets_words_that_do_not_come_up_again(monkeypatch):
    import pyarrow as pa

    from galeforce.llm import tokens

    monkeypatch.setattr(tokens, "REMEMBERED", 20)
    encoder, rng = tokens.Encoder(tokenizer("word_bpe_49k.json")), random.Random(5)
    for _ in range(20):
        text = " ".join(["again and again", *invented_words(rng, 15), "two  spaces"[:rng.choice([3, 11])]])
        ids, offsets = encoder.encode(pa.array([text, "again and"]), 2)
        plain = [encoder.tokenizer.encode(x, add_special_tokens=False).ids + [2] for x in (text, "again and")]
        assert ids.tolist() == sum(plain, []) and offsets[1] == len(plain[0])
    encoder.forget()
    assert 0 < len(encoder.hashes) <= 20 and len(encoder.pool) == encoder.sizes.sum()


def test_url_rules_match_brute_force(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/e"), ("allow", "a.b.net", "/e"), ("block", "b.net", "/e")]
    hosts = ["com", "EXAMPLE.com", "www.example.com", "x.www.example.com", "badexample.com", "b.net", "a.b.net",
             "z.a.b.net", "ab.net", "net", "com.", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1?x=/fr/", "/e#a", "?a/b", "/fr/")] + [None, "", "no"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    got = rows_of(judge_urls(pages, spark.createDataFrame(rules, "action string, host string, path string")), "page_id")
    for i, url in enumerate(urls):
        found = re.match(r".*?://([^/?#]*)([^?#]*)", url or "", re.DOTALL)
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, a) for a, h, p in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, *best[1:]), url


def test_tiles_cover_moved_parts():
    words = np.arange(1, 21, dtype=np.uint64)
    doc = np.concatenate([np.full(5, 99, np.uint64), words[10:], np.full(3, 98, np.uint64), words[:10]])
    assert sorted(greedy_tiles(words, doc, 3)) == [(5, 10, 10), (18, 0, 10)]


def test_benchmark_passages_are_found(spark, documents):
    rng = random.Random(5)
    items = [invented_words(rng, 30) for _ in range(4)]
    moved = items[1][15:] + invented_words(rng, 40) + items[1][:15]
    texts = [" ".join(invented_words(rng, 50) + items[0]).upper(), " ".join(moved), " ".join(items[2][:12]), *ODD]
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(8, None), (9, "")],
                                  "item_id long, text string")
    got = rows_of(benchmark_overlap(documents(texts), bench), "doc_id")
    assert [(got[i].contaminated, got[i].item_id) for i in (0, 1)] == [(True, 0), (True, 1)]
    assert not any(got[i].contaminated for i in range(2, len(texts)))
    assert benchmark_overlap(documents(ODD), bench.limit(0)).where("contaminated").count() == 0


def test_main_text_leaves_page_furniture_out(spark):
    def page(title, body):
        return (f"<html><head><title>{title}</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a>"
                f"</nav><div class='ad banner'>Buy</div><article><h1>{title}</h1>{body}<div id='comments'>me too</div>"
                f"</article><footer>&copy; us</footer></body></html>")

    pages = [page(f"T{i} &amp; co", f"<p><b>bo</b>ld {i}<br><p>next\n  line</p>" * (i + 1)) for i in range(6)]
    pages += [None, "", "<p>plain &lt;b&gt; text<p", "<article><p>cut <!-- off"]
    df = spark.createDataFrame([(i, f"http://host/{i}" if i < 6 else None, x) for i, x in enumerate(pages)],
                               "page_id long, url string, html string")
    got = rows_of(extract_main_text(df), "page_id")
    for i in range(6):
        assert got[i].text == f"T{i} & co " + " ".join([f"bold {i} next line"] * (i + 1))
    assert [got[i].text for i in range(6, 10)] == ["", "", "plain <b> text", "cut"]
    assert got[0].n_chars == len(got[0].text)


def test_main_text_leaves_out_only_what_equals_the_template(spark):
    # on the six pages with the lowest hashes, which are the sample, the headline is the same
    ids = [r.id for r in spark.range(40).orderBy(F.xxhash64("id"), "id").collect()]
    heads = {i: "News" if n < 6 else f"Headline {i}" for n, i in enumerate(ids)}
    rows = [(i, f"http://host/{i}", f"<article><h1>{head}</h1><p>Text {i}</p><h6>Read on</h6></article>")
            for i, head in heads.items()]
    got = rows_of(extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert all(got[i].text == f"{head} Text {i}" for i, head in heads.items())


def test_quality_and_toxicity_on_held_out_rows(spark, documents):
    rng = random.Random(11)
    good = [" ".join(invented_words(rng, 80)) for _ in range(300)]
    junk = [" ".join(w + "$$$" for w in invented_words(rng, 80)) for _ in range(100)]
    rude = [t + " blarg blargish" for t in good[:60]]  # an invented insult
    texts = good + junk + rude
    labels = spark.createDataFrame([(i, int(not 300 <= i < 400), int(i >= 400)) for i in range(0, 460, 2)],
                                   "doc_id long, quality int, toxic int")
    docs = documents(texts + ODD)
    scores = rows_of(score_quality(docs, train_quality(docs, labels)), "doc_id")
    assert np.mean([(scores[i].score >= 0.7) == (not 300 <= i < 400) for i in range(1, 460, 2)]) > 0.95
    grades = rows_of(toxicity.score_severity(docs, toxicity.train_severity(docs, labels)), "doc_id")
    assert np.mean([grades[i].toxic == (i >= 400) for i in range(1, 460, 2)]) > 0.95
    assert len(scores) == len(grades) == len(texts) + len(ODD)


def test_secrets_are_told_from_other_long_strings(documents):
    rng = random.Random(2)
    texts = list(ODD)
    for _ in range(60):  # credentials and numbers made up for the test
        value = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        texts.append(f"some text token = \"{value}\" and card {rng.randrange(10 ** 15, 10 ** 16)} end")
    docs = documents(texts)
    found = secret_scan.find_candidates(docs, secret_scan.common_words(docs))
    forest = secret_scan.train_forest(secret_scan.findings_from_context(found.where("doc_id % 2 = 0")))
    judged = secret_scan.judge_candidates(found.where("doc_id % 2 = 1"), forest).collect()
    assert len(judged) == 60 and all(r.is_secret == (r.length == 40) for r in judged)


def test_secrets_of_every_form_are_found(documents):
    # credentials made up for the test
    made_up = {"GITHUB_PAT=%s": "ghp_" + "a1B2" * 9, "we saw %s in the log": "AKIA" + "ABCD2345" * 2,
               "Authorization: Bearer %s": "eyJhbGciOi.eyJzdWIi.c2ln", "password=%s": "a!b&c", "db_pass: '%s'": "open sesame",
               "\"secret\": \"%s\"": "swordfish", "pwd = %s": "123456", "api_token: str = \"%s\"": "abc", "x: passwd=%s": "q#1"}
    plain = ["author: smith", "max_tokens=512", "password = None", "the secret: never stop", "token = ${TOKEN}"]
    usual = [f"token = \"{i:040x}\" and card {10 ** 15 + i}" for i in range(300)]
    docs = documents([form % value for form, value in made_up.items()] + plain + usual)
    found = secret_scan.find_candidates(docs, secret_scan.common_words(docs))
    forest = secret_scan.train_forest(secret_scan.findings_from_context(found))
    judged = secret_scan.judge_candidates(found, forest).where("is_secret and doc_id < 14").orderBy("doc_id").collect()
    assert [(r.doc_id, r.secret) for r in judged] == list(enumerate(made_up.values()))


def test_dictionary_counts_the_words_of_all_documents(documents):
    texts = ["common words"] * 2500 + ["rare"]
    assert all(secret_scan.common_words(documents(texts, first)) == {"common", "words", "rare"} for first in range(0, 9000, 3000))


def test_toxic_terms_are_learned_at_every_share_of_toxic_labels(spark, documents):
    rng = random.Random(5)
    for share in (0.3, 0.5, 0.7):
        texts = [" ".join(invented_words(rng, 40)) + " blarg" * (i < 400 * share) for i in range(400)]  # an invented insult
        labels = spark.createDataFrame([(i, int(i < 400 * share)) for i in range(400)], "doc_id long, toxic int")
        docs = documents(texts)
        grades = rows_of(toxicity.score_severity(docs, toxicity.train_severity(docs, labels)), "doc_id")
        assert np.mean([grades[i].toxic == (i < 400 * share) for i in range(400)]) > 0.95


def test_operators_take_empty_tables(spark, documents):
    empty = documents([])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (exact_dedup.exact_duplicates(empty), near_duplicates(empty),
                   token_round_trip(empty, tokenizer("byte_bpe_50k.json"), 0),
                   score_quality(empty, train_quality(empty, labels)),
                   toxicity.score_severity(empty, toxicity.train_severity(empty, labels))):
        assert result.count() == 0
