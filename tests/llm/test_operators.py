"""Every operator on small rows made up for the test, odd rows included."""

import collections
import itertools
import os
import random
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from posttrends.llm import backoff_model, language_spans, main_text, mixing, piece_transducer, quality_rules
from posttrends.llm import simhash_groups, token_files, url_verdicts, vector_search

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, simhash string, n_words int"
ENGLISH = "the cat and the dog went to the house with that thing over there".split()
GERMAN = "der hund und die katze gingen nicht ohne das schöne haus über straßen".split()


def made_up_docs(n=60):
    """Two languages, copies, nulls, empty and long texts, and columns named like results."""
    pick = random.Random(5)
    rows = []
    for i in range(n):
        words = ENGLISH if i % 2 else GERMAN
        text = " ".join(pick.choices(words, k=20 + i)) + ".\nLast  line\t" + str(i)
        rows.append((i, text, "en" if i % 2 else "de", f"s{i % 3}", len(text), "x", 1))
    rows += [(n, rows[3][1], "en", "s0", 1, None, None), (n + 1, None, "en", None, None, None, None),
             (n + 2, "", None, None, 0, None, None), (n + 3, " \t\n", "de", "s1", 3, None, None),
             (n + 4, "the long text, " * 20_000, "en", "s1", None, None, None), (n + 5, "12 34 !!", None, "s2", 8, None, None)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOCS)


def test_main_text_keeps_article_only():
    page = """<head><title>T</title></head><body><nav><a href=/>Home</a></nav><div id="cookie-notice">We use cookies.</div>
    <div class="content"><h1>Title</h1><p>First, with &eacute; and   spaces
    inside it, long enough.<p>Second<br>part, <a href=x>linked</a> too.</div>
    <div class="sidebar"><p>Side, text, with, commas</p></div><div id="comments"><p>Great, great, great, post</p></div>
    <form><p>Your name, please</p></form><footer>&copy; us</footer>"""
    assert main_text.main_text(page) == ("Title\nFirst, with é and spaces inside it, long enough.\nSecond part, linked too.")
    assert [main_text.main_text(t) for t in ("", "plain", "<p>a<![odd[ x ]]>b", "<script>x</script>")] == ["", "plain", "ab", ""]


def test_main_text_keeps_all_of_a_nested_article():
    long = "A long text, with commas, that fills the inner container of the page. " * 5
    inner = f"<div class='entry-content'><p>{long}</p><p>{long}</p></div>"
    text = "\n".join([long.strip()] * 2)
    side = "<ul><li><a href=/a>One</a></li><li><a href=/b>Two</a></li></ul>"
    for start, end in (("<article>", "</article>"), ("<main>", "</main>"), ("<div>", "</div>")):
        def page(body, start=start, end=end):
            return main_text.main_text(f"<html><body>{side}{start}{body}{end}<footer>us</footer></body></html>")

        assert page(f"<h1>Title</h1><div><div>{inner}</div></div>") == f"Title\n{text}"
        assert page(f"Before {inner}<h4>List</h4><ul><li>a</li><li>b</li></ul><div class=share>Send</div>after") == (
            f"Before\n{text}\nList\na\nb\nafter")


def test_main_text_judges_containers_by_what_they_hold():
    text = "A sentence of the story, long enough to count, with some commas in it. " * 4
    story = f"<p>{text}</p><p>{text}</p>"
    told = "\n".join([text.strip()] * 2)
    for names in ("content no-sidebar", "post has-comments", "sidebar-right content", "layout-sidebar"):
        assert main_text.main_text(f'<body><div class="{names}"><h1>Title</h1>{story}</div></body>') == f"Title\n{told}"
    titled = '<article><div class="article-header"><h1>Title</h1></div>{}<h2 id="search">Search</h2><p>{}</p><h2 id="related-work">Work</h2></article>'
    assert main_text.main_text(titled.format(story, text)) == f"Title\n{told}\nSearch\n{text.strip()}\nWork"
    teaser = "<article><h2>Other story</h2><p>What it is about, in a sentence that is longer than eighty characters, or so.</p></article>"
    about = "<div><h3>About this site</h3><p>We have written about all kinds of things, day by day, for more than ten years.</p></div>"
    page = f"<body>{teaser}<article><h1>Title</h1>{story}</article>{about}{teaser}</body>"
    assert main_text.main_text(page) == f"Title\n{told}"


def test_main_text_drops_furniture_that_holds_most_text():
    reply = f"<p>{'I think, as a reader, that this is right. ' * 9}</p>"
    comments = f'<div class="comments">{f"""<article class="comment-body">{reply}</article>""" * 9}</div>'
    page = '<body><div class="post"><h1>Title</h1><p>A short story, but a story.</p></div>{}</body>'
    assert main_text.main_text(page.format(comments)) == "Title\nA short story, but a story."
    assert main_text.main_text('<body><div class="cookie-notice"><p>We use cookies, as all do.</p></div></body>') == ""


def test_main_text_of_pages_with_many_open_tags():
    start = time.process_time()
    assert main_text.main_text("<p>" + "<b>" * 100_000 + "text") == "text"
    assert main_text.main_text("<b><table><tr><td>" + "<div>x</b></u>" * 20_000).count("x") == 20_000
    assert time.process_time() - start < 10


def test_main_text_of_null_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "<p>é</p>", "y")], "page_id long, html string, text string")
    assert [tuple(r) for r in main_text.with_main_text(pages).select("page_id", "text", "n_chars").collect()] == [
        (1, "", 0), (2, "é", 1)]
    assert main_text.with_main_text(pages.where("page_id > 5")).count() == 0


def test_backoff_model_adds_up_to_one(spark, docs):
    texts = docs.where("text is not null")
    counts = backoff_model.count_words(texts)
    vocabulary = backoff_model.build_vocabulary(counts)
    table = backoff_model.count_pairs(texts, vocabulary)
    model = backoff_model.fit_pairs(table, vocabulary)
    parts = collections.defaultdict(list)
    for row in table.collect():
        parts[row.bucket].append(row.asDict())
    rows = {bucket: model.scores(part, vocabulary) for bucket, part in parts.items()}
    times = {bytes(row.word): row.n for row in counts.collect()}
    ids = np.array([vocabulary.ids([w])[0][1] for w in times] + [(1 << 64) - 1], np.uint64)  # the last is an unseen word
    single = vocabulary.shares(np.array([*times.values(), 0]))
    assert single.sum() == pytest.approx(1.0)
    assert len(vocabulary.words) + 1 < len(times)
    for context in ids[:-1]:
        contexts = np.full(len(ids), context)
        buckets = backoff_model._buckets(contexts, ids, contexts, vocabulary.buckets)
        gains = [rows[b].of(contexts[i:i + 1], ids[i:i + 1], model)[0] if b in rows else model.backoff[int(context)]
                 for i, b in enumerate(buckets.tolist())]
        assert (single * np.power(10.0, gains)).sum() == pytest.approx(1.0)


def test_backoff_model_knows_pairs_of_all_words(spark):
    """Words seen twice, and frequent ones beyond the symbols, are contexts and successors like any other."""
    texts = [f"left{i} right{i}" for i in range(40) for _ in range(2 + i % 2 * 6)]
    rows = [*enumerate(texts), (1000, "left3 right3"), (1001, "left3 right5"), (1002, "left2 right2"), (1003, "left2 right4")]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    many, few = ({r.doc_id: r.score for r in backoff_model.score_documents(data, F.col("doc_id") < 1000, n).collect()}
                 for n in (backoff_model.SYMBOLS, 4))
    assert many[1000] > many[1001] + 1 and many[1002] > many[1003] + 0.5
    assert few == pytest.approx(many)


def test_backoff_scores_match_counts(spark, docs):
    got = {r.doc_id: r for r in backoff_model.score_documents(docs, F.col("doc_id") % 5 != 0).collect()}
    rows = made_up_docs()
    tokens = {r[0]: (r[1] or "").lower().encode().split() + [b""] for r in rows}
    counts = collections.Counter(itertools.chain.from_iterable(t for i, t in tokens.items() if i % 5))
    slots = sum(counts.values()) + len(counts) + 1
    assert set(got) == set(tokens)
    for i, words in tokens.items():
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in counts for w in words))
        assert got[i].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / slots) for w in words))
        assert np.isfinite(got[i].score) and got[i].score <= 0
    held = [i for i in tokens if i % 5 == 0 and i < 60]
    assert sum(got[i].score for i in held) > sum(got[i].base_score for i in held)


def test_backoff_model_of_no_texts(spark, docs):
    assert backoff_model.score_documents(docs.where("doc_id < 0"), F.lit(True)).count() == 0


def test_token_files_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/byte_bpe_50k.json"
    plain = Tokenizer.from_file(file)
    odd = [(100, "a  b \n c"), (101, "<|endoftext|> x"), (102, " lead"), (103, "don't  stop "), (104, "a  b"), (104, "again")]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    token_files.write_token_files(rows, f"{scratch}/ids", file)
    got = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    want = {(i, tuple(plain.encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t in rows.collect()}
    assert {(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got} == want
    assert [r.start for r in got] == list(itertools.accumulate([0, *(r.n_tokens for r in got)]))[:-1]
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in got)


def test_grammar_and_random_access():
    pick = np.random.default_rng(3)
    for top in (50, 200_000):
        ids = np.tile(pick.integers(0, top, 40), 200).astype(np.uint32)
        ids[500:700] = 7
        ends = np.array([1, 450, 5000, len(ids)])
        symbols, symbol_ends, grammar = token_files.compress(ids, ends)
        width = 2 if grammar.base + len(grammar.rules) <= 1 << 16 else 4
        row = {"base": grammar.base, "rules": grammar.rules.astype("<u4").tobytes(), "symbol_bytes": width,
               "rule_lengths": grammar.lengths.astype("<u4").tobytes(), "symbols": symbols.astype(f"<u{width}").tobytes(),
               "doc_symbols": np.diff(symbol_ends, prepend=0).astype("<u4").tobytes(),
               "doc_ids": np.arange(4).astype("<i8").tobytes()}
        assert len(symbols) < len(ids) / 2
        assert b"".join(ids for _, ids in token_files._documents(row)) == ids.tobytes()
        for first, last in ((0, 1), (17, 90), (4000, 4549)):
            assert token_files.read_slice(row, 2, first, last).tolist() == ids[450 + first:450 + last].tolist()


def test_languages_of_texts_and_spans(spark, docs):
    model = language_spans.learn_languages(docs.where("doc_id % 4 != 2"))
    mixed = [(0, " ".join(ENGLISH * 3 + GERMAN * 2)), (1, None), (2, "12 !!"), (3, ""), (4, "über")]
    got = language_spans.with_language(spark.createDataFrame(mixed, "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in got] == ["en", "und", "und", "und", "de"]
    assert [(s.lang, s.first_word) for s in got[0].lang_spans] == [("en", 0), ("de", 3 * len(ENGLISH))]
    assert 0.5 < got[0].lang_score < 1 and got[1].lang_score == 0
    tested = language_spans.with_language(docs.where("doc_id % 4 = 2 and doc_id < 60"), model)
    assert tested.where("lang_pred != lang").count() == 0
    nothing = language_spans.learn_languages(docs.where("doc_id < 0"))
    assert {r.lang_pred for r in language_spans.with_language(docs, nothing).collect()} == {"und"}


def test_pieces_equal_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    file = piece_transducer.piece_model(TOKENIZERS)
    library, own = SentencePieceProcessor(model_file=file), piece_transducer.PieceTransducer(file)
    pick = random.Random(1)
    parts = ["a", "the", "ing", " ", "  ", "é", "ß", "\n", "😀", "12", "..", "中", "ﬁ", "\x00"]
    for text in ["", " ", "x", *("".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(3000))]:
        assert np.frombuffer(own.encode(text), "<i4").tolist() == library.encode(text), text
        assert own.decode(own.encode(text)) == text
    got = {r.doc_id: r for r in piece_transducer.with_pieces(docs, file).collect()}
    assert got[61].piece_ids == [] and got[61].n_pieces == 0 and all(r.restored for r in got.values())
    marked = spark.createDataFrame([("a ▁b",)], "text string")
    assert not piece_transducer.with_pieces(marked, file).first().restored


def test_mix_meets_targets(spark, docs):
    sizes = mixing.document_sizes(docs.where("doc_id != 64"))
    cuts = mixing.source_cuts(sizes, mixing.source_targets(sizes))
    by_source = {}
    for r in mixing.with_copies(sizes, cuts, ("source_size", "target")).collect():
        total = by_source.setdefault(r.source, [r.source_size, r.target, 0, 0])
        total[2] += r.copies * r.size
        total[3] = max(total[3], r.size)
        assert 0 <= r.copies <= 2
    for size, target, taken, largest in by_source.values():
        assert target <= 2 * size and abs(taken - target) <= largest / 2 + 1
    assert sum(v[1] for v in by_source.values()) == pytest.approx(1.5 * sum(v[0] for v in by_source.values()))
    # Weights 3, 1, 2: the first source is full at twice its size, the others share the rest 1 to 2.
    assert by_source["s0"][1] == 2 * by_source["s0"][0]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixing.mixed_documents(docs.where("doc_id < 0")).count() == 0


def test_url_rules_and_verdicts(spark):
    urls = ["http://a.Example.NET/en/1", "http://a.example.net/fr/1", "https://x.org/fr/", "https://x.org/en/", "ftp://net", None,
            "no scheme", "http://example.com/de/5?q=1#t", "http://badexample.com/de/5", "http://example.com?x/de/"]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_verdicts.with_verdict(rows).collect()}
    assert [got[i].rule for i in range(10)] == ["example.net/en/", "net/", "org/fr/", None, None, None, None, "example.com/de/",
                                                 None, None]
    assert (got[0].host, got[0].path, got[5].host, got[9].path) == ("a.example.net", "/en/1", "", "")
    assert [got[i].verdict for i in (0, 1, 2, 7)] == ["allow", "block", "allow", "block"]
    assert url_verdicts.with_verdict(rows.where("page_id in (3, 5)")).where("verdict = 'allow'").count() == 2


def test_url_suffixes_are_learned_from_all_labelled_urls(spark):
    """Far fewer URLs than sites have labels go to the trees, yet each site's own labels count."""
    sites = [(f"site{i}.org", "block" if i % 2 else "allow") for i in range(10, 50)]
    rules = [url_verdicts.UrlRule(f"old.{site}", "/", verdict) for site, verdict in sites]
    urls = [(f"https://old.{site}/{n}",) for site, _ in sites for n in range(10, 40)] + [(f"https://new.{site}/10",) for site, _ in sites]
    got = url_verdicts.with_verdict(spark.createDataFrame(urls, "url string"), rules, max_labelled=60).where("rule is null")
    assert {r.host: r.verdict for r in got.collect()} == {f"new.{site}": verdict for site, verdict in sites}


def test_search_equals_brute_force(spark):
    pick = np.random.default_rng(1)
    rows = [(i, pick.integers(-200, 200, 6).astype(float).tolist()) for i in range(400)]
    rows += [(i, [50.0] * 6) for i in range(400, 480)] + [(480, [1.0]), (481, []), (7, rows[7][1])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(5)
    got = vector_search.top_inner_products(frame, F.col("vec_id") % 50 == 0, 5, pivots=8).collect()
    padded = [(i, np.array(v + [0.0] * (6 - len(v)))) for i, v in rows]
    want = set()
    for query, vector in padded:
        if query % 50 == 0:
            best = sorted((-int(vector @ other), i) for i, other in padded if i != query)[:5]
            want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want
    assert vector_search.top_inner_products(frame.where("vec_id < 0"), F.lit(True), 5).count() == 0


def test_search_keeps_far_cells_apart(spark):
    pick = np.random.default_rng(4)
    centres = 200 * np.eye(6)
    rows = [(i, [float(x) for x in np.round(centres[i % 6] + pick.normal(0, 3, 6))]) for i in range(900)]
    vectors = np.array([v for _, v in rows])
    cells = vector_search._Cells(centres, np.full(6, 15.0), np.full(6, 30_000.0))
    assert (vector_search._meeting(cells, np.full(6, 15.0)) == np.eye(6, dtype=bool)).all()
    got = collections.defaultdict(list)
    data = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    for r in vector_search.top_inner_products(data, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert got == {q: sorted(((i, int(vectors[q] @ vectors[i])) for i in range(900) if i != q),
                             key=lambda p: (-p[1], p[0]))[:5] for q in range(0, 900, 50)}


def test_repeated_window_words_by_brute_force(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choices("abcd", k=pick.randint(0, 60))) for _ in range(200)] + [None, "x\nx\n \n \nx y"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules.with_text_counts(frame).collect():
        words = (row.text or "").split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = collections.Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(inside))
        assert row.n_dup_lines == (1 if row.text and "\n" in row.text else 0)


def test_quality_rules_find_symbol_texts(spark):
    good, bad = " ".join(ENGLISH), " | ".join(GERMAN)
    rows = [(i, f"{bad} {i}" if i % 4 == 0 else f"{good} {i}") for i in range(400)] + [(400, None), (401, "few words")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(0, 300)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality_rules.judged(texts, quality_rules.learn_from_labels(texts, labels)).collect()}
    assert all(kept[i] == (i % 4 != 0) for i in range(400)) and not kept[400] and not kept[401]
    assert quality_rules.learn_from_labels(texts, labels.where("doc_id < 0")) == []


def test_simhash_groups_by_brute_force(spark, docs):
    def fingerprint(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(i, t) for i, t, *_ in made_up_docs() if i != 64] + [(200 + i, "same text of one two three " * 9 + "w" * i)
                                                                 for i in range(12)]
    prints = {i: fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = simhash_groups.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.simhash % (1 << 64), r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}


def test_index_of_fingerprints_is_not_broadcast(spark):
    prints = spark.createDataFrame([(1,), (3,), (1 << 40,)], "simhash long")
    links = simhash_groups.fingerprint_links(prints)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in links.sort("a", "b").collect()] == [(1, 3), (1, 1 << 40), (3, 1 << 40)]


def test_corpus_pipeline_stages(spark, docs, scratch):
    import corpus_pipeline

    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = corpus_pipeline.run(spark, scratch)
    ids = {r.doc_id for r in got.collect()}
    assert ids <= set(range(60)) and 60 not in ids and len(ids) > 30
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("doc_id < 0"), scratch).count() == 0


def test_encoders_agree_with_their_libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from posttrends.llm.piece_transducer import PieceTransducer
    from posttrends.llm.token_files import CachedEncoder

    folder = os.environ["TOKENIZER_DIR"]
    # Made-up texts with odd spaces, marks of the tokenizers, unknown letters and long runs.
    texts = ["", " ", "a", " a", "a  b", " \n x ", "a\n b", "é ö　 ü", "Ġ Ġb ĠĠ", "<|endoftext|> x", "日本語 😀😀 aaaaa",
             "=" * 70 + " ----- .....", "ab" * 300, "x" * 3000, "the unbelievable internationalisation of thethethe"]
    tokens, pieces = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    library = Tokenizer.from_file(tokens)
    encoder, transducer, model = CachedEncoder(tokens), PieceTransducer(pieces), SentencePieceProcessor(model_file=pieces)
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(transducer.encode(text), "<i4").tolist() == model.encode(text)


def test_more_languages_than_a_byte_can_number(spark):
    pick = random.Random(4)
    words = {f"l{i:03d}": ["".join(pick.choices("abcdefghijklmnop", k=8)) for _ in range(12)] for i in range(200)}
    rows = [(i, " ".join(pick.choices(own, k=30)), lang) for i, (lang, own) in enumerate(list(words.items()) * 2)]
    texts = spark.createDataFrame([*rows, (999, "½ ² ① 12", None)], "doc_id long, text string, lang string")
    got = language_spans.with_language(texts, language_spans.learn_languages(texts)).collect()
    assert all(r.lang_pred == (r.lang or "und") for r in got)


def test_pipeline_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    import corpus_pipeline

    text = "Some words of a clean text that says a number of different things about cats, dogs and {}."
    rows = [(i, text.format(f"bird {i}"), None, "s", i, "mine", 7.5) for i in range(20)] + [(20, "12 34", None, "s", 0, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long, lang_pred string, kept double")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.in_one_language, corpus_pipeline.of_good_quality):
        for known in (docs, docs.withColumn("lang", F.lit("en"))):
            got = stage(spark, known, str(tmp_path))
            assert got.columns == docs.columns
            assert sorted(map(tuple, got.collect())) == sorted(map(tuple, known.where("doc_id < 20").collect()))


def test_mix_takes_no_document_more_often_than_allowed(spark):
    rows = [(i, "a b c" if i % 5 else " ", f"s{i % 2}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mixed_documents(docs, weights=(9.0, 1.0))
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2


def test_new_words_are_put_together_from_known_pieces(monkeypatch):
    from tokenizers import Tokenizer

    from posttrends.llm import token_files

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(file), token_files.CachedEncoder(file)

    def check(texts):
        for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text

    check(["a made, up text\nwith words."])
    known = set(encoder.pieces)
    check(["so up, made words, text."])
    assert set(encoder.pieces) == known
    # Made-up texts with odd spaces, apostrophes and marks, while pieces are forgotten all the time.
    monkeypatch.setattr(token_files, "_CACHED_PIECES", 5)
    monkeypatch.setattr(token_files, "_CHARACTERS_AT_ONCE", 40)
    check(["", "a", "a ", " it's .'s ''s", "x  y", "x\n\ny z\n w", "é1é, Él×b", "q <|endoftext|>b c", "日本 a…b. c", "1a 2,3 b\n'll"])


def test_known_pieces_take_little_memory():
    import tracemalloc

    import pyarrow as pa

    encoder = token_files.CachedEncoder(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    pick = random.Random(6)
    text = " ".join("".join(pick.choices("abcdefghij", k=8)) for _ in range(30_000))
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(text)
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert len(encoder.pieces) > 29_000
    assert held < 100 * len(encoder.pieces)
