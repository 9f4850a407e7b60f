"""The regex-based URL, markdown and link handling against independent implementations built on
Python's own URL splitter and HTML parser, over every URL and published post in the tables."""

import re
from html.parser import HTMLParser
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from pressroom.functions.urls import site_path, url_scheme
from pressroom.operators import links
from pressroom.operators import posts as P
from pressroom.sources.catalog import Catalog

SITE_HOSTS = ("site.example.org", "www.site.example.org")


def expected_site_path(u: str):
    sp = urlsplit(u)
    path = sp.path if sp.netloc or "://" in u else ""
    return path.strip("/") if sp.scheme in ("http", "https") and (sp.hostname or "") in SITE_HOSTS else None


def test_site_paths_match_urlsplit(spark, sf001):
    c = Catalog(spark, sf001)
    urls = c.pageviews.select(F.col("url").alias("u")).union(c.pageviews.select(F.col("referrer").alias("u")))
    urls = urls.union(links.chart_origins(c.charts).select(F.col("originUrl").alias("u"))).distinct()
    rows = urls.filter(F.col("u").isNotNull()).select("u", url_scheme("u").alias("s"), site_path("u").alias("sp")).collect()
    assert rows
    for r in rows:
        assert r.sp == expected_site_path(r.u), r.u
        assert (r.s or None) == (urlsplit(r.u).scheme or None), r.u


class Markdown(HTMLParser):
    """Reference converter: headings, links, images and list items kept; other tags dropped."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.out, self.stack, self.skip = [[]], [], 0

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag in ("script", "style"):
            self.skip += 1
        elif self.skip:
            return
        elif tag in ("h1", "h2", "h3", "h4", "h5", "h6") or (tag == "a" and "href" in a):
            self.stack.append((tag, a))
            self.out.append([])
        elif tag == "img":
            self.out[-1].append(f"![{a.get('alt') or ''}]({a.get('src') or ''})")
        elif tag == "li":
            self.out[-1].append("\n- ")

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
        elif not self.skip and self.stack and self.stack[-1][0] == tag:
            t, a = self.stack.pop()
            inner = "".join(self.out.pop())
            self.out[-1].append(f"[{inner}]({a['href']})" if t == "a" else "\n" + "#" * int(t[1]) + " " + inner + "\n")

    def handle_data(self, d):
        if not self.skip:
            self.out[-1].append(d)

    def handle_entityref(self, name):
        self.handle_data(f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")

    def text(self):
        while self.stack:
            self.stack.pop()
            inner = "".join(self.out.pop())
            self.out[-1].append(inner)
        s = "".join(self.out[0])
        for k, v in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")]:
            s = s.replace(k, v)
        return re.sub(r"\s+", " ", s).strip()


def test_markdown_matches_html_parser(spark, sf001):
    c = Catalog(spark, sf001)
    md = P.post_markdown(c.posts).withColumnRenamed("postId", "id")
    rows = P.published_legacy(c.posts).select("id", "content").join(md, "id").collect()
    assert rows
    for r in rows:
        ref = Markdown()
        ref.feed(r.content or "")
        ref.close()
        assert re.sub(r"\s+", " ", r.markdown).strip() == ref.text(), r.id


class Sources(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.skip, self.found = 0, []

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
            return
        a = dict(attrs)
        key = {"a": "href", "img": "src", "iframe": "src"}.get(tag)
        if not self.skip and key and a.get(key) is not None:
            self.found.append((a[key], tag))

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)


def link_kind(v: str, tag: str):
    if v == "" or v.lower().startswith(("#", "mailto:", "javascript:")):
        return None
    if tag == "img":
        return "image"
    sp = urlsplit(v)
    on_site = sp.scheme in ("http", "https") and (sp.hostname or "") in SITE_HOSTS
    if (v.startswith("/") and not v.startswith("//")) or on_site:
        return "internal_link"
    return "external_link" if sp.scheme in ("http", "https") else None


def test_links_and_embeds_match_html_parser(spark, sf001):
    c = Catalog(spark, sf001)
    want_links, want_charts = set(), set()
    for r in P.published_legacy(c.posts).select("id", "content").collect():
        p = Sources()
        p.feed(r.content or "")
        p.close()
        for v, tag in p.found:
            if tag == "iframe":
                sp = urlsplit(v)
                if sp.scheme in ("http", "https") and (sp.hostname or "") in SITE_HOSTS and sp.path.startswith("/grapher/"):
                    slug = sp.path[len("/grapher/"):].split("/")[0]
                    if slug:
                        want_charts.add((r.id, slug))
                continue
            link = v.strip().replace("&amp;", "&")
            kind = link_kind(link, tag)
            if kind:
                want_links.add((r.id, link, kind))
    assert {(r.postId, r.link, r.kind) for r in links.post_links(c.posts).collect()} == want_links
    assert {(r.postId, r.slug) for r in links.post_charts(c.posts).collect()} == want_charts
