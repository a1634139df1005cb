from regiolens.llm.url_templates import judge_urls


def test_rules_hosts_and_paths(spark):
    urls = ["https://A.Example.com/en/1?x=1", "http://www.example.com/en/2#t", "http://deep.www.example.com/en/", "https://x.net/es/9",
            "https://x.net", "https://x.net?q=/es/", "no scheme", None, "://net/fr/a?b", "https://notnet/es/1", "https://x.net/es/9"]
    pages = spark.createDataFrame([(i, u, "v") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert found == {
        0: ("a.example.com", "/en/1", "example.com/en/", "block"), 1: ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        2: ("deep.www.example.com", "/en/", "www.example.com/en/", "allow"), 3: ("x.net", "/es/9", "net/es/", "block"),
        4: ("x.net", "", None, "allow"), 5: ("x.net", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("net", "/fr/a", "net/fr/", "block"), 9: ("notnet", "/es/1", None, "allow"), 10: ("x.net", "/es/9", "net/es/", "block")}
    assert judge_urls(pages.limit(0)).count() == 0


def test_templates_generalise_from_labelled_pages(spark):
    rules = [("shop.test", "/item/a", "block"), ("shop.test", "/help/", "allow")]
    names = [f"{first}{second}" for first in "abcdefgh" for second in "klmnopqrst"]
    urls = [f"http://shop.test/item/a{n}" for n in names] + ["http://shop.test/item/zebra"] + [f"http://shop.test/help/{n}" for n in names]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert found[80].template == "/item/*" and found[80].rule is None and found[80].verdict == "block"
    assert all(found[i].verdict == "allow" for i in range(81, 161))


def test_uncovered_branches_are_judged_by_alike_ones(spark):
    rules = [("shop.test", "/es/", "block"), ("shop.test", "/fr/", "block"), ("shop.test", "/help/", "allow")]
    kinds = {"es": ["{}", "{}.html"], "fr": ["{}", "{}.html"], "en": ["{}", "{}.html"], "help": ["faq/{}"], "team": ["faq/{}"],
             "blog": ["post/{}/print"]}
    urls = [f"http://shop.test/{first}/{kind.format(n)}" for first, below in kinds.items() for kind in below for n in range(20)]
    urls += [f"http://other.test/en/{n}" for n in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {(r.host, r.path.split("/")[1], r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {("shop.test", "es", "block"), ("shop.test", "fr", "block"), ("shop.test", "en", "block"),
                     ("shop.test", "help", "allow"), ("shop.test", "team", "allow"), ("shop.test", "blog", "allow"),
                     ("other.test", "en", "allow")}
