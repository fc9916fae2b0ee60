"""Registered domains of hosts."""

from attemptflow.llm.url_reputation import registered_domain


def test_sites_under_a_public_suffix_are_domains_of_their_own(spark):
    expected = {"a.shop.co.uk": "shop.co.uk", "shop.co.uk": "shop.co.uk", "x.y.news.com.br": "news.com.br",
                "co.uk": "co.uk", "www.myco.uk": "myco.uk", "a.b.example.com": "example.com", "localhost": "localhost",
                "": ""}
    hosts = spark.createDataFrame([(h,) for h in expected], "host string")
    assert dict(hosts.select("host", registered_domain(hosts.host)).collect()) == expected
