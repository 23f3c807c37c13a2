"""Page texts, periodic runs and manifest proofs against brute-force versions, on small made-up rows."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from gazelake.llm import manifest, periodic_runs, queries, wrappers

MENU = "<head><title>t</title><script>if (a < b) {'</p>'}</script></head><nav><ul><li>Home<li>News</ul></nav>"
# Made-up pages with the faults of real ones: missing end tags, character references, adverts, comments.
PAGES = [
    ("http://a.example/1", MENU + "<div class='ad'>Buy!</div><article><h1>One &amp; all</h1><p>First\n <b>bold</b>&nbsp;text<p>Second<br>line</article><footer>f1</footer>", "One & all\n\nFirst bold text\n\nSecond line"),
    ("http://a.example/2", MENU + "<article><header><h1>Two</h1></header><ul><li>x<li>y</ul><div id=comments><p>nice</div><p>end", "Two\n\nx\n\ny\n\nend"),
    ("https://b.example:80/", "<body class='no-sidebar'><div class='main-content'><p>kept</p></div><aside>no</aside><form>no</form>", "kept"),
    ("https://c.example/", "<div class='cookie-notice'>We bake</div><p>plain</p><table><tr><td>1<td>2</table><!-- open", "plain\n\n1 2"),
    (None, "just text", "just text"),
    ("no address", "", ""),
    ("http://a.example/3", None, ""),
    ("http://a.example/4", "<div>" * 5000 + "deep" + "<a '" * 5000, "deep"),
]


def test_main_texts_of_odd_pages(spark):
    rows = [(k, url, html) for k, (url, html, _) in enumerate(PAGES)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("x")).withColumn("wrapper", F.lit("y"))
    got = {r.page_id: r for r in wrappers.main_texts(df.unionByName(df)).collect()}
    assert [(got[k].url, got[k].text) for k in range(len(PAGES))] == [(url, text) for url, _, text in PAGES]
    assert wrappers.main_texts(df).count() == len(PAGES)
    assert wrappers.main_texts(df.where("false")).count() == 0


def test_mismatches_become_optional_or_repeated_groups_and_slots():
    pages = ["<nav>menu</nav><article><h1>A</h1><p>x<h2>s</h2><p>y</article>", "<article><h1>B</h1><p>z</article><footer>f</footer>"]
    each = []
    whole = wrappers.Wrapper()
    for page in pages:
        each.append(wrappers.Wrapper())
        for w in (whole, each[-1]):
            w.add_page(wrappers.tokens(page))
    assert whole.expression() == 'nav-["menu"]? article[h1[#text] (p[#text] h2["s"]?)+] footer-["f"]?'
    each[0].add_wrapper(wrappers.Wrapper(each[1].saved()))
    assert each[0].expression() == whole.expression()


def test_texts_that_all_pages_of_a_host_have_are_template():
    pages = [f"<p class='x'>Site name</p><h2>title {k}</h2>" for k in range(wrappers.TEMPLATE_PAGES)]
    whole = wrappers.Wrapper()
    for page in pages:
        whole.add_page(wrappers.tokens(page))
    assert [whole.main_text(wrappers.tokens(p), whole.slots()) for p in pages] == [f"title {k}" for k in range(len(pages))]


def every_run(words):
    found, n = set(), len(words)
    for q in range(1, n // 3 + 1):
        same = [words[k] == words[k + q] for k in range(n - q)] + [False]
        start = 0
        for k, s in enumerate(same):
            if not s:
                run = words[start : k + q]
                if len(run) >= max(24, 3 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                    found.add((start, len(run), q))
                start = k + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating_text(pick):
    letters = pick.choice(["a", "ab", "abcdefgh"])
    words = [pick.choice(letters) for _ in range(pick.randint(0, 150))]
    for _ in range(pick.randint(0, 3)):
        unit = [pick.choice(letters) for _ in range(pick.randint(1, 40))] * pick.randint(1, 2) + ["z"] * pick.randint(0, 1)
        at = pick.randint(0, len(words))
        words[at:at] = (unit * 5)[: pick.randint(1, 5 * len(unit))]
    return words


def test_periodic_runs_are_those_of_all_periods(spark):
    pick = random.Random(4)
    texts = [repeating_text(pick) for _ in range(300)]
    rows = [(k, " \n".join(words)) for k, words in enumerate(texts)] + [(None, None), (-1, ""), (-2, "na " * 200000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(0))
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(df).collect()}
    for k, words in enumerate(texts):
        runs = every_run(words)
        again = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(r) for r in got[k].runs] == runs
        assert got[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in again)
    assert (got[None].runs, got[None].collapsed, got[-1].runs) == ([], "", [])
    assert ([tuple(r) for r in got[-2].runs], got[-2].collapsed) == ([(0, 200000, 1)], "na")
    assert periodic_runs.periodic_runs(df.where("false")).count() == 0


def test_the_run_with_most_periods_is_reported(spark):
    texts = ["x " + "a b c " * 9 + "d " * 27, "a b " * 20 + "x " + "c d " * 20, "none"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r[1:6] for r in queries.periodic_run_report(df).orderBy("doc_id").collect()]
    assert got == [(2, 28, 27, 1, 27000), (2, 0, 40, 2, 20000), (0, None, None, None, None)]


def digest(text):
    return sha256(text.encode()).hexdigest()


def top_of(hashes):
    while len(hashes) > 1:
        hashes = [digest("".join(hashes[k : k + 2])) for k in range(0, len(hashes), 2)]
    return hashes[0]


@pytest.fixture(scope="module")
def documents(spark):
    pick = random.Random(8)
    rows = [(k, pick.choice(["a", None]), pick.choice(["en", "en", "en", "ö", None]), k % 5 or None, "ü" * (k % 7)) for k in range(0, 1200, 3)]
    rows += [(7, "a", "xx", 1, None), (None, None, "en", None, None), (3, "other", "en", 1, "same id")]
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")


def test_all_rows_fold_to_the_root_unless_altered(documents, monkeypatch):
    odd = documents.withColumns({c: F.lit("x") for c in ("tree", "at", "n", "hash", "level")})
    altered = F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    got = manifest.audited_rows(odd, {"n_chars": altered}).collect()
    trees = {}
    for r in documents.collect():
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))
        trees.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, leaf, r))
    roots = {lang: top_of([leaf for _, _, leaf, _ in sorted(leaves, key=lambda x: x[:3])]) for lang, leaves in trees.items()}
    root = top_of([roots[lang] for lang in sorted(roots, key=lambda x: (x is not None, (x or "").encode()))])
    want = {leaf: (roots[lang], r) for lang, leaves in trees.items() for _, _, leaf, r in leaves}
    assert len(got) == len(want)
    for g in got:
        subroot, r = want[g.leaf]
        assert (g.doc_id, g.subroot, g.root) == (r.doc_id, subroot, root)
        assert g.verified == (r.n_chars is None or r.doc_id is None or r.doc_id % 2 == 1)
    assert manifest.audited_rows(documents.where("false")).count() == 0


def test_proofs_of_some_leaves_fetch_the_fewest_nodes(spark):
    n = 100
    hashes = [digest(str(k)) for k in range(n)]
    leaves = spark.createDataFrame([("t", k, n, h) for k, h in enumerate(hashes)], "tree string, at long, n long, hash string")
    nodes = manifest.tree_nodes(leaves, levels=3)
    assert manifest.tree_roots(leaves, nodes).first().hash == top_of(hashes)
    some = leaves.where("at IN (0, 1, 2, 57, 96, 99)")
    proofs = manifest.inclusion_proofs(some, nodes, levels=3).join(some, ["tree", "at"])
    assert {r[0] for r in proofs.select(manifest.folded("hash", "before", "after")).collect()} == {top_of(hashes)}
    assert manifest.missing_nodes(np.arange(n), n) == []
    assert manifest.missing_nodes(np.array([0, 1, 2]), 8) == [(0, 3), (2, 1)]
