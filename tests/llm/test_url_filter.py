import random

from demandgrid.llm.queries import URL_RULES
from demandgrid.llm.url_filter import classify_urls
from demandgrid.sources.tables import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns


def run_url_filter(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, enumerate(urls), "page_id long, url string")
    )
    rules = create_local_dataframe(
        spark, rules, "host string, path string, verdict string"
    )
    rows = classify_urls(pages_df, rules, **options).orderBy("page_id").collect()
    assert all(row.digest == "mine" for row in rows)
    return [(row.host, row.path, row.rule, row.verdict) for row in rows]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    deep_host = "a." * 5_000 + "example.net"
    deep_path = "/en" * 50_000
    cases = {
        "http://a.NET/x?y": ("a.net", "/x", "net/", "block"),
        "https://m.example.net/en/1#/de/": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "x://example.com/de/?to=x://org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://É.planet/": ("É.planet", "/", None, "allow"),
        f"http://{deep_host}{deep_path}": (
            deep_host,
            deep_path,
            "example.net/en/",
            "allow",
        ),
        "file:///en/": ("", "/en/", None, "allow"),
        "a.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert run_url_filter(spark, [*cases, *cases], URL_RULES) == [*cases.values()] * 2


def test_rules_with_colliding_prefixes_match_brute_force(spark, without_broadcasts):
    rng = random.Random(0)

    def generate_address():
        host = ".".join(rng.choices(["a", "b", "cc", "d", "e"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 6)))

    rules = [(*generate_address(), rng.choice(["allow", "block"])) for _ in range(600)]
    addresses = [generate_address() for _ in range(500)]

    def classify_brute_force(host, path):
        matches = [
            (len(h + p), verdict == "block", h.count("."), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return host, path, *(max(matches)[3:] if matches else (None, "block"))

    urls = [f"http://{host}{path}" for host, path in addresses]
    actual = run_url_filter(spark, urls, rules, default="block", prefix_bytes=1)
    assert actual == [classify_brute_force(*address) for address in addresses]


def test_handles_edge_case_rules_and_empty_tables(spark):
    rules = [("A.org", None, "block"), (None, "/", "block"), ("b.org", "/", None)]
    verdicts = [
        row[2:]
        for row in run_url_filter(spark, ["x://a.org", "x://b.org/", "x:///"], rules)
    ]
    assert verdicts == [("a.org", "block"), (None, "allow"), (None, "allow")]
    assert run_url_filter(spark, ["x://a.org"], []) == [("a.org", "", None, "allow")]
    assert run_url_filter(spark, [], rules) == []
