from shopwise.llm import queries
from shopwise.llm.urls import declared_links, judge_pages, parse_rules

RULES = parse_rules(queries.SITE_RULES)


def judge(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(rows)],
                                  "page_id long, url string, html string, verdict string")
    got = judge_pages(spark, pages, declared_links(pages), RULES).collect()
    return [tuple(r)[1:] for r in sorted(got)]


def test_longest_rule_wins(spark):
    assert judge(spark, [(u, None) for u in (
        "http://a.Example.org/es/1", "https://example.org/en/12?x=/es/", "http://example.org/en/2", "http://example.com/fr/",
        "HTTP://B.com/de/x#y", "http://notexample.org", "http://org?x", None, "no address", "http://badexample.net/es/")]) == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("example.com", "/fr/", "com/fr/", "allow"),
        ("b.com", "/de/x", "com/de/", "block"), ("notexample.org", "", None, "allow"), ("org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("badexample.net", "/es/", None, "allow")]


def test_other_addresses_share_a_block_unless_one_is_allowed(spark):
    canonical = '<head><LINK href="{}" rel="canonical"></head>'.format
    refresh = "<meta http-equiv=refresh content='0; url={}'>".format
    rows = [("http://a.net/1", refresh("http://b.net/2")), ("https://b.net/2#top", canonical("/3")), ("http://b.net/3", canonical("//shop.com/de/9")),
            ("http://c.net/x/y", canonical("z")), ("http://c.net/x/z", refresh("http://x.com/de/1")), ("http://d.net/", canonical("http://c.net/x/z")),
            ("http://e.net/", canonical("http://x.com/de/2") + refresh("http://www.org/")), ("http://f.net/", canonical("http://f.net/")),
            ("http://g.com/fr/1", canonical("http://x.com/de/3")), ("http://h.net/", "<p>canonical</p>")]
    assert [r[-1] for r in judge(spark, rows)] == ["block"] * 6 + ["allow"] * 4


def test_empty_table(spark):
    assert judge(spark, []) == []


def test_only_declared_purposes_are_links(spark):
    # made-up pages: the words stand in file names, other attributes and other tags
    blocked = "http://x.com/de/1"
    rows = [(f"http://p{i}.net/", html) for i, html in enumerate([
        f'<link rel="stylesheet" href="{blocked}/refresh.css">', f'<link rel=icon title=canonical href="{blocked}">',
        f'<meta name="refresh" content="0; url={blocked}">', f'<a rel="canonical" href="{blocked}">',
        f"<link rel='nofollow canonical' href='{blocked}'>", f'<link href="{blocked}" REL=canonical>',
        '<link rel="canonical" href="http://q.net/?a=1&amp;b=2">'])] + [("http://q.net/?a=1&b=2", f'<meta http-equiv="Refresh" content="0;URL={blocked}">')]
    assert [r[-1] for r in judge(spark, rows)] == ["allow"] * 4 + ["block"] * 4
