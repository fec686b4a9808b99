"""Corpus operators against plain Python, on small made-up texts and on a stored table."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import (decontamination, language, licenses, line_frequency, main_text, mixing, near_duplicates,
                         repeated_passages, sharding, url_filter)
from marquee.llm.license_texts import KNOWN_TEXTS, MIT

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {code: code + 32 for code in range(65, 91)}
COLUMNS = "doc_id long, text string, lang string, source string, kept string, id string, size string, shard string, row string"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def sentence(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: nulls in every column, blank, very long and repeated texts, and columns that operators also use."""
    rng = random.Random(5)
    body = sentence(rng, 80)
    rows = [(1, body, "en", "a"), (2, body.upper(), "en", "a"), (2, body.upper(), "en", "a"), (3, body + " more", None, None),
            (4, None, "en", "b"), (5, "", None, "b"), (6, " \n\t ", "de", None), (7, "één", "de", "a"), (None, body, "en", None),
            (None, None, None, None), (8, sentence(rng, 60_000, 50_000), "de", "b"), (9, "12 34 !!", "en", "a"),
            (10, "x" * 300_000, "de", "a")]
    return spark.createDataFrame([(*row, "k", "i", "s", "h", "r") for row in rows], COLUMNS).cache()


@pytest.fixture(scope="module")
def stored_docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


def brute_groups(rows, k, percent=80):
    sets, parent, holders, shared = {}, {}, defaultdict(list), Counter()
    for key, text in rows:
        w = words(text)
        sets[key] = {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else ({tuple(w)} if w else set())
        parent[key] = key
        for shingle in sets[key]:
            holders[shingle].append(key)

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for keys in holders.values():
        shared.update(combinations(keys, 2))
    for (a, b), n in shared.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {key: (len(sets[key]), root(key)) for key in sets}


@pytest.mark.parametrize("k", [2, 5])
def test_near_duplicates_match_all_pairs(stored_docs, k):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(stored_docs, k).collect()}
    assert got == brute_groups([(r.doc_id, r.text) for r in stored_docs.collect()], k)


def test_near_duplicates_join_chains_of_gradual_edits(spark):
    rng, rows = random.Random(1), []
    text = [f"t{i}" for i in range(100)]
    for key in range(60):
        rows.append((key, " ".join(text)))
        text[rng.randrange(100)] = f"new{key}"
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, 2).collect()}
    assert got == brute_groups(rows, 2)


def test_near_duplicates_around_the_limit_of_a_large_group(spark):
    """Made-up copies of one text: a group with few edits each, and texts with so many that some just miss the limit."""
    rng, text = random.Random(3), [f"t{i}" for i in range(120)]
    rows = []
    for key in range(150):
        copy = list(text)
        for at in rng.sample(range(120), 1 if key < 100 else rng.randrange(4, 9)):
            copy[at] = f"new{key}x{at}"
        rows.append((key, " ".join(copy)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()}
    want = brute_groups(rows, 2)
    assert got == want and 1 < len({component for _, component in want.values()}) < 51


def test_near_duplicates_of_short_texts(spark):
    """Made-up texts of five words and the same with one more: four of five word pairs are shared, exactly the limit."""
    rows = []
    for n in range(1500):
        text = " ".join(f"w{n}x{i}" for i in range(5))
        rows += [(2 * n, text), (2 * n + 1, f"{text} more{n}")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), k=2).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == brute_groups(rows, 2)


def test_parity_bits_never_exceed_the_difference():
    draw = np.random.default_rng(4)
    for size in (1, 50, 3000):
        a, b = (np.unique(draw.integers(0, 4 * size, size).astype(np.uint64)) for _ in range(2))
        bits = near_duplicates.parity_bits(a) ^ near_duplicates.parity_bits(b)
        assert len(bits) == near_duplicates.PARITY_BITS // 64
        assert sum(int(x).bit_count() for x in bits.view(np.uint64)) <= len(np.setxor1d(a, b))


def test_near_duplicates_of_odd_rows(odd_docs):
    got = near_duplicates.near_duplicates(odd_docs, 2).collect()
    assert len(got) == odd_docs.count()
    assert {r.component_id for r in got if r.doc_id in (1, 2, 3)} == {1}
    assert all(r.kept and r.component_id == r.doc_id for r in got if r.n_shingles == 0)
    left = near_duplicates.without_near_duplicates(odd_docs, 2)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 4, 5, 6, 7, 8, 9, 10]


def test_repeated_passages_match_all_windows(spark, stored_docs):
    holders, spans, want = defaultdict(set), {}, set()
    for row in stored_docs.collect():
        spans[row.doc_id] = [(m[0].translate(LOWER), m.start(), m.end()) for m in WORD.finditer(row.text)]
        for at in range(len(spans[row.doc_id]) - 49):
            holders[tuple(w for w, _, _ in spans[row.doc_id][at:at + 50])].add(row.doc_id)
    for key, found in spans.items():
        hits = [at for at in range(len(found) - 49) if len(holders[tuple(w for w, _, _ in found[at:at + 50])]) > 1]
        while hits:
            run = 1
            while run < len(hits) and hits[run] <= hits[run - 1] + 50:
                run += 1
            want.add((key, hits[0], hits[run - 1] - hits[0] + 50, found[hits[0]][1], found[hits[run - 1] + 49][2]))
            hits = hits[run:]
    got = repeated_passages.repeated_passages(stored_docs).collect()
    assert {(r.doc_id, r.first_word, r.n_words, r.start, r.end) for r in got} == want and len(got) == len(want)


def test_repeated_passages_at_the_limit_and_in_odd_rows(spark, odd_docs):
    rng = random.Random(2)
    exact, short = sentence(rng, 50, 10_000), sentence(rng, 49, 10_000)
    rows = [(i, f"{sentence(rng, 9 * i, 10_000)} {exact if i < 3 else short} {sentence(rng, 30, 10_000)}") for i in range(1, 5)]
    got = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words) for r in got) == [(1, 9, 50), (2, 18, 50)]
    found = {(r.doc_id, r.n_words) for r in repeated_passages.repeated_passages(odd_docs).collect()}
    assert found == {(1, 80), (2, 80), (3, 80), (None, 80)}


def test_mixture_meets_targets(spark, odd_docs):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, sentence(rng, rng.choice([3, 40, 900])), rng.choice("abcde")) for i in range(1500)],
                                 "doc_id long, text string, source string")
    mixed = mixing.mixture(docs).collect()
    total = sum(r.size for r in mixed)
    by_source = {r.source: (r.source_size, r.target) for r in mixed}
    assert sum(t for _, t in by_source.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s + 1e-6 for s, t in by_source.values())
    open_levels = {t / w for (s, t), w in zip((by_source[x] for x in "abcde"), (5, 2, 1, 5, 2), strict=True) if t < 2 * s - 1e-6}
    assert max(open_levels) == pytest.approx(min(open_levels))
    for source, (_, target) in by_source.items():
        assert sum(r.copies * r.size for r in mixed if r.source == source) == pytest.approx(target, abs=3)
    assert sorted(mixed) == sorted(mixing.mixture(docs.repartition(7)).collect())
    kept = mixing.mixed_rows(odd_docs)
    assert kept.columns == odd_docs.columns and max(Counter(r.doc_id for r in kept.collect() if r.doc_id != 2).values()) <= 4


def test_mixture_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_UNITS", 16)
    monkeypatch.setattr(mixing, "LANDING_UNITS", 8)
    rng = random.Random(9)
    docs = spark.createDataFrame([(i, sentence(rng, rng.randrange(1, 60)), "ab"[i % 9 == 0]) for i in range(1200)],
                                 "doc_id long, text string, source string")
    mixed = mixing.mixture(docs, share=1.2).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(1200))
    for source in "ab":
        assert sum(r.copies * r.size for r in mixed if r.source == source) == pytest.approx(
            next(r.target for r in mixed if r.source == source), abs=3)


def test_flight_keeps_totals():
    rng = random.Random(4)
    size, chance = [rng.randrange(1, 500) for _ in range(999)], [rng.random() for _ in range(999)]
    after = mixing.flight(chance, [1] * 999, size, rng)
    assert sum(0 < p < 1 for p in after) <= 2
    assert sum(after) == pytest.approx(sum(chance))
    assert np.dot(after, size) == pytest.approx(np.dot(chance, size))


def test_shards_are_contiguous_and_balanced(stored_docs, odd_docs):
    rows, texts = sharding.assign_shards(stored_docs).collect(), {r.doc_id: r.text.encode() for r in stored_docs.collect()}
    held, slots = Counter(), defaultdict(list)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))
        held[r.shard] += r.size
        slots[r.shard].append((r.slot, r.doc_id))
    part, largest = sum(held.values()) / 16, max(map(len, texts.values())) + 1
    assert len(held) == 16 and all(abs(size - part) <= largest for size in held.values())
    assert all([s for s, _ in sorted(at)] == list(range(len(at))) for at in slots.values())
    assert [d for k in range(16) for _, d in sorted(slots[k])] == sorted(texts)
    by_id = {r.doc_id: r.shard for r in sharding.with_shards(stored_docs).collect()}
    assert by_id == {r.doc_id: r.shard for r in rows}
    odd = sharding.with_shards(odd_docs, 4)
    assert sorted(odd.columns) == sorted(odd_docs.columns) and odd.where("shard is null").count() == 0
    assert sharding.assign_shards(odd_docs, 4).count() == odd_docs.count()


def test_line_frequency_counts_and_verdicts(spark, stored_docs, odd_docs):
    texts = {r.doc_id: r.text for r in stored_docs.collect()}
    for r in line_frequency.judge_lines(stored_docs).collect():
        w = WORD.findall(texts[r.doc_id])
        windows, inside = Counter(zip(w, w[1:], w[2:], strict=False)), set()
        for at in range(len(w) - 2):
            if windows[tuple(w[at:at + 3])] > 1:
                inside |= {at, at + 1, at + 2}
        lines = [line for line in texts[r.doc_id].split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(texts[r.doc_id].count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(w) < 50 or 2 * len(inside) > len(w))
    rng = random.Random(6)
    common = sentence(rng, 60, 9_000)
    rows = [(i, common.upper() + "  \n" + sentence(rng, 5 if i < 40 else 90, 9_000), "h") for i in range(80)]
    rows += [(100 + i, sentence(random.Random(7), 90, 9_000), "h") for i in range(50)]  # copies of one text
    got = {r.doc_id: r for r in line_frequency.judge_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {i for i, r in got.items() if not r.kept} == set(range(40))
    clean = line_frequency.without_common_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in clean} == {i: text.split("\n")[-1] for i, text, _ in rows if i >= 40}
    assert line_frequency.without_common_lines(odd_docs).columns == odd_docs.columns
    assert line_frequency.judge_lines(odd_docs).count() == odd_docs.count()


def test_common_lines_of_large_and_small_hosts(spark):
    large = spark.range(60_000).selectExpr("id as doc_id", "concat(if(id % 60 = 0, 'A long footer\\n', ''), 'text ', id) as text", "'large' as source")
    small = spark.range(100_000, 100_005).selectExpr("id", "concat('A footer\\n', if(id < 100002, 'A pair\\n', ''), 'text ', id)", "'small'")
    got = line_frequency.judge_lines(large.union(small)).where("common_chars > 0").select("doc_id", "common_chars").collect()
    assert {tuple(r) for r in got} == {*((i, 11) for i in range(0, 60_000, 60)), *((i, 7) for i in range(100_000, 100_005))}


def test_headings_of_a_growing_host(spark):
    """A heading that 1.5 % of a large host's texts share is no boilerplate; a sentence is."""
    docs = spark.range(80_000).selectExpr(
        "id as doc_id", "concat(if(id % 70 = 0, 'Introduction\nAll rights are reserved\n', ''), 'text ', id) as text", "'a' as source")
    got = line_frequency.judge_lines(docs).where("common_chars > 0").select("doc_id", "common_chars").collect()
    assert {tuple(r) for r in got} == {(i, 20) for i in range(0, 80_000, 70)}


def test_leaks_survive_edits(spark, odd_docs):
    rng = random.Random(8)
    items = [(i, " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(12 + 4 * i))) for i in range(12)]
    docs = [(100, "Nothing of the kind is in here. " * 20), (101, " ".join(items[11][1].split()[:7]) + " and then on its own")]
    for key, text in items:
        letters = list(text)
        for _ in range(len(text) // 25):
            letters[rng.randrange(len(letters))] = rng.choice("xyz")
        docs += [(key, f"Vorher é. {''.join(letters).upper()}! Afterwards."), (key + 20, f"é {text} é")]
    benchmark = spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string")
    got = decontamination.with_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in got} == {
        **{key: [key] for key, _ in items}, **{key + 20: [key] for key, _ in items}, 100: [], 101: []}
    assert all(r.text[x.start:x.end] == items[x.item_id][1] for r in got for x in r.leaks if 20 <= r.doc_id < 40)
    assert decontamination.without_leaks(odd_docs, benchmark).count() == odd_docs.count()
    assert decontamination.without_leaks(odd_docs, benchmark.limit(0)).columns == odd_docs.columns


def plain_edits(piece: bytes, text: bytes) -> int:
    """The fewest edits between the piece and any part of the text, one cell of the table at a time."""
    row = [0] * (len(text) + 1)
    for i, wanted in enumerate(piece, 1):
        above, row = row, [i]
        for j, byte in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (byte != wanted)))
    return min(row)


def test_alignments_side_by_side():
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"abc ", k=rng.randrange(1, 90))) for _ in range(9)]
    begun = bytes(rng.choices(b"abc ", k=20))
    pairs = {n: ((begun if n % 2 else b"") + bytes(rng.choices(b"abc ", k=rng.randrange(1, 30))), rng.choice(texts)) for n in range(400)}
    wanted = {n: plain_edits(*pair) for n, pair in pairs.items()}
    assert {n: edits for n, (edits, _) in decontamination.fewest_edits(pairs, 9).items()} == {n: e for n, e in wanted.items() if e <= 9}
    assert all(plain_edits(pairs[n][0], pairs[n][1][:end]) == edits for n, (edits, end) in decontamination.fewest_edits(pairs, 9).items())


def test_items_that_share_an_instruction():
    """A text that quotes only the instruction is near every item, and holds those alone that it quotes whole."""
    rng = random.Random(4)
    shared = "Read the question with care and choose the one answer that fits best among the options given to you below: "
    items = [shared + " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(12)) for _ in range(2000)]
    index = decontamination.build_index(list(range(len(items))), items)
    edited = items[9].replace("question", "kwestion")
    found = list(decontamination.leaks(index, pa.array([f"First. {items[5]} Last.", edited, "Nothing."])))
    whole = {(text, item) for text, item, *_ in found
             if sum(f[:2] == (text, item) for f in found) == sum(piece.item == item for piece in index.pieces)}
    assert whole == {(0, 5), (1, 9)}


def test_leaks_of_short_items(spark):
    items = [(1, "What is the capital of France?"), (2, "法国的首都是哪里？"), (3, "Yes, indeed"), (4, "Who wrote Hamlet?"), (5, " ".join(["long"] * 20))]
    texts = {"She asked: “what is the capital of FRANCE?” Nobody knew.": [(1, "what is the capital of FRANCE")],
             "What is the capital of Frances": [], "Somewhat is the capital of France": [], "What is a capital of France?": [], "Yes, indeed": [],
             "请问法国的首都是哪里？谢谢": [(2, "法国的首都是哪里？")], "é who wrote\nHamlet": [(4, "who wrote\nHamlet")], "Who wrote": [], "Hamlet?": []}
    for benchmark in (items, items[:4]):
        got = decontamination.with_leaks(spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1),
                                         spark.createDataFrame(benchmark, "item_id long, text string")).collect()
        assert {r.text: [(x.item_id, r.text[x.start:x.end]) for x in r.leaks] for r in got} == texts
        assert all((x.edits, x.share) == (0, 1.0) for r in got for x in r.leaks)


def test_licenses_in_other_spellings(spark, odd_docs):
    rows = [(1, f"Copyright (c) 2020 Somebody\n\n{MIT.lower().replace(',', '')}"), (2, "An article.\nReleased under the MIT LICENCE"),
            (3, "It mentions that others released under the MIT License what they wrote."), (4, None)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.whole, r.n_lines) for r in got} == {(1, "MIT", True, 0), (2, "MIT", False, 1)}
    assert licenses.scan_licenses(odd_docs).count() == 0


def test_license_titles_and_list_markers(spark):
    texts = {name: text for name, _, text in reversed(KNOWN_TEXTS) if name in ("BSD-2-Clause", "BSD-3-Clause", "0BSD", "ISC", "MIT") and len(text) > 300}
    titles = {"BSD-3-Clause": "BSD 3-Clause License", "BSD-2-Clause": 'BSD 2-Clause "Simplified" License', "0BSD": "Zero-Clause BSD License",
              "MIT": "The MIT License (MIT)", "ISC": "# ISC License:"}
    rows = [(name + way, text) for name, terms in texts.items() for way, text in {
        "": terms, " titled": f"{titles[name]}\n\nCopyright (c) 2020, A. Body\n\n{terms}",
        " bulleted": re.sub(r"(?m)^[1-3]\.", "  *", terms), " lettered": re.sub(r"(?m)^([1-3])\.", r"(\1)", terms)}.items()]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).where("whole").collect()
    assert {r.doc_id: r.license for r in got} == {name: name.split()[0] for name, _ in rows}


def test_full_license_texts(spark):
    """Whole licences, with an owner filled in and without the advice after the terms."""
    apache, gpl, mozilla = (next(text for name, _, text in KNOWN_TEXTS if name == wanted and "END OF TERMS" in text or name == wanted == "MPL-2.0")
                            for wanted in ("Apache-2.0", "GPL-3.0-only", "MPL-2.0"))
    rows = [(1, apache.replace("[yyyy] [name of copyright owner]", "2020 Somebody")), (2, gpl.split("END OF TERMS")[0]), (3, mozilla),
            (4, re.sub(r"(?<=\S)\n *(?=\S)", " ", apache.split("END OF TERMS")[0])), (5, mozilla[:9000])]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where("whole").collect()
    assert {(r.doc_id, r.license, r.permissive) for r in got} == {
        (1, "Apache-2.0", True), (2, "GPL-3.0-only", False), (3, "MPL-2.0", False), (4, "Apache-2.0", True)}


def test_main_text_of_pages(spark):
    article = "<h1>Caf&eacute; &amp; bar</h1><p>First\n  part<br>goes&nbsp;on.</p>{}<p>Last <b>pa</b>rt.</p>"
    text = "Café & bar\nFirst part goes on.\nLast part."
    advert = '<div class="ad-box">' + "Buy this now. " * 200 + "</div>"
    pages = [f"<nav><a href='/'>Home</a></nav><article>{article.format(advert)}</article><footer>Legal</footer>",
             f"<body><div id=menu>Home</div><div class='post'>{article.format('<script>var a = 1</script>')}</div><section class='comments'><p>Nice</p></section>",
             f"<header>Site</header><main>{article.format('<!-- <p>no</p> -->')}</main><aside>More</aside><form>Name</form>"]
    assert [main_text.main_text(page) for page in pages] == [text] * 3
    rows = spark.createDataFrame([(1, "u", pages[0]), (2, None, None), (None, "u", ""), (3, "u", "<p>a < b & c")], "page_id long, url string, html string")
    assert [(r.page_id, r.text, r.n_chars) for r in main_text.extract_main_text(rows).collect()] == [
        (1, text, len(text)), (2, "", 0), (None, "", 0), (3, "a < b & c", 9)]


def test_main_text_without_end_of_head():
    page = "<!doctype html><head><meta charset=utf-8><title>Title</title><style>p {}</style>%s<article><p>First part.<p>Last part.</article>"
    for between in ("</head><body>", "<body>", ""):
        assert main_text.main_text(page % between) == "First part.\nLast part."


def test_ordinary_markup_keeps_the_whole_article():
    first, second, menu = "<p>First part of it.</p>", "<p>Second part of it.</p>", "<nav><a href='/'>Home</a></nav>"
    article, expected = f"<article>{first}{second}</article>", "First part of it.\nSecond part of it."
    pages = {
        f'<nav><svg class="i"/><a href="/">Home</a></nav>{article}': expected,
        f'{menu}<article>{first}<svg class="i"/>{second}</article>': expected,
        f'{menu}<div class="layout has-sidebar">{article}<div class="sidebar">More</div></div>': expected,
        f'{menu}<div class="sidebar-layout">{article}<aside>More</aside></div>': expected,
        f'{menu}<div class="content no-sidebar">{first}{second}</div>': expected,
        f'{menu}<article class="post category-advertising">{first}{second}</article>': expected,
        f"<nav><ul><li><a href='/'>Home</a></li></ul>{article}": expected,
        f"{menu}<article>{first}<p>So <math><mi>x</mi></math> is.</p></article>": "First part of it.\nSo x is.",
        f"{menu}<article>{first}<ul><li><a href='/a'>Source</a></li></ul></article>": "First part of it.\nSource",
        f"<article>{first}<nav>{'<a href=/>Page</a><br>' * 3000}</nav>{second}</article>": expected,
        f"{article}<div class='comments'><article class='comment'><p>Nice</p></article></div>": expected,
        f"<button>Menu{article}": expected,
    }
    assert {page[:99]: main_text.main_text(page) for page in pages} == {page[:99]: text for page, text in pages.items()}


def test_the_scan_finds_the_best_of_all_regions():
    rng = random.Random(8)
    for _ in range(300):
        scores = [rng.randrange(-5, 6) for _ in range(rng.randrange(12))]
        start, end = main_text.best_region(scores)
        assert sum(scores[start:end]) == max([0, *(sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1))])


def test_url_rules_and_terms(spark):
    cases = {
        "https://a.example.org/es/1": "block", "https://EXAMPLE.org/en/12": "block", "http://casino.example.org/x": "allow",
        "http://free-bets.example.com/en/1": "block", "http://therfree.example.com/bets": "allow", "http://x.com/de/a": "block",
        "http://casino.com/fr/a": "allow", "http://casino.net?x=/fr/": "block", "no scheme casino": "block", "": "allow", None: "allow",
        "http://notexample.org": "allow", "http://mycom/de/": "allow",
        "http://farm.example.net/free-range/": "allow", "http://a.net/phishing-awareness": "allow", "http://a.net/adult-education": "allow",
        "http://a.net/sex-dating": "block"}
    rows = spark.createDataFrame([(i, url) for i, url in enumerate(cases)], "page_id long, url string")
    got = url_filter.judge_urls(rows).orderBy("page_id").collect()
    assert [r.verdict for r in got] == list(cases.values())
    assert (got[0].host, got[0].path, got[0].rule) == ("a.example.org", "/es/1", "example.org/es/")
    assert (got[7].host, got[7].path, got[7].rule) == ("casino.net", "", None)


def test_language_network_gradients():
    rng = np.random.default_rng(0)
    shapes = (2, 257, 24), (2, 8, 24), (16, 3), (3,)
    weights = [rng.normal(0, 0.4, shape) for shape in shapes]
    spans, labels = np.array([[1, 2, 3, 256], [4, 1, 256, 256]]), np.array([2, 0])

    def loss():
        p = language.position_probabilities(language.Network(["a", "b", "c"], *weights), spans)
        return -np.log(p[np.arange(2), :, labels])[spans < 256].mean()

    slopes = language.gradients(language.Network(["a", "b", "c"], *weights), spans, labels)
    for weight, slope, at in zip(weights, slopes, [(1, 2, 9), (0, 3, 20), (5, 1), (2,)], strict=True):
        weight[at] += 1e-3
        above = loss()
        weight[at] -= 2e-3
        assert slope[at] == pytest.approx((above - loss()) / 2e-3, rel=0.02, abs=1e-5)
        weight[at] += 1e-3


def test_languages_of_held_out_documents(stored_docs, odd_docs):
    found = language.label_languages(stored_docs).where(language.held_out()).collect()
    assert len(found) > 250 and np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.label_languages(odd_docs).collect() if r.doc_id}
    assert {key for key, lang in odd.items() if lang == "und"} == {4, 5, 6, 9}
    assert language.with_known_language(odd_docs).columns == odd_docs.columns


def test_whole_texts_are_learned(spark, monkeypatch):
    """Long words go in spans of 16 bytes, and the last word of a long text counts too."""
    monkeypatch.setattr(language, "train", lambda spans, labels, weights: dict(zip(spans, weights, strict=True)))
    text = " word" * 49_998 + " " + "x" * 20 + "\n\tlast"
    learned = language.learn_languages(spark.createDataFrame([(0, text, "en"), (1, " ", "en"), (7, "", "de")], "doc_id long, text string, lang string"))
    assert learned == {b"word": 49_998 * 20_000, b"x" * 16: 20_000, b"xxxx": 20_000, b"last": 20_000}


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "train", lambda spans, labels, weights: list(zip(spans, labels, weights, strict=True)))
    docs = spark.range(6000).selectExpr("id as doc_id", "concat('text ', id) as text", "case when id < 9 then 'fr' when id < 2000 then 'de' else 'en' end as lang")
    learned = language.learn_languages(docs, 100)
    assert {weight for span, _, weight in learned if span != b"text"} == {language.WORD_WEIGHT // 2}
    drawn = Counter(lang for span, lang, _ in learned if span != b"text")
    assert drawn["fr"] == docs.where("lang = 'fr'").where(~language.held_out()).count() > 0
    assert sum(drawn.values()) == 100 and min(drawn["de"], drawn["en"]) > 25


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    for operator in (near_duplicates.near_duplicates, near_duplicates.without_near_duplicates, repeated_passages.repeated_passages,
                     mixing.mixture, mixing.mixed_rows, sharding.assign_shards, sharding.with_shards, line_frequency.judge_lines,
                     licenses.scan_licenses, language.label_languages, language.with_known_language):
        assert operator(none).count() == 0


def test_hashing_words_takes_little_memory():
    import tracemalloc

    import numpy as np

    from marquee.llm.words import word_bounds, word_hashes
    data = np.frombuffer(b"abcdefg " * (1 << 17), np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    word_hashes(data, starts, ends)  # the powers stay in memory
    tracemalloc.start()
    word_hashes(data, starts, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * len(data)
