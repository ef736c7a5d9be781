import time

from made_up import prose
from kestrel.llm.page_text import extract_text, read_blocks

# A made-up site layout with everything that is not the article.
PAGE = """<!doctype html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header class="site">Site name</header><nav><ul><li><a href=/a>Home</a></li><li>News {n}</li></ul></nav>
<div class="cookie-notice">We use cookies</div><div id="wrap"><aside>Popular {n}</aside>
<div class="story"><h2>Head {n}</h2><p>{text} &amp; <b>bo</b>ld<br>next&nbsp; line {n}<p>Second   para {n}</p>
<div class="ad">Buy {n}</div><form><label>Mail</label><input></form></div>
<div id="comments"><p>{comment}</p></div></div><footer>&copy; {n}</footer></body></html>"""


def test_the_article_alone_is_extracted(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.replace("{n}", str(i)).replace("{text}", prose(i, 40)).replace("{comment}", prose(i + 50, 90))) for i in range(12)]
    rows += [(100, "https://b.example/", "<p>Only text"), (101, None, None), (102, "https://a.example/x", ""), (None, "nonsense", "a < b <i>c</i>")]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i in range(12):
        assert found[i].text == f"Head {i} {prose(i, 40)} & bold next line {i} Second para {i}"
        assert found[i].n_chars == len(found[i].text)
    assert [found[k].text for k in (100, 101, 102, None)] == ["Only text", "", "", "a < b c"]


def _texts(spark, pages):
    """Extracted texts of pages of one host, in order."""
    rows = [(i, f"https://c.example/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).orderBy("page_id").collect()]


def test_repeated_text_of_articles_stays(spark):
    own = [prose(1, 50)] * 9 + [prose(k, 50) for k in (2, 3, 4)]
    pages = [f"<nav>Home</nav><article><h2>Summary</h2><p>{text}</p></article>" for text in own]
    assert _texts(spark, pages) == [f"Summary {text}" for text in own]


def test_articles_split_over_containers_stay_whole(spark):
    page = "<div class=menu>Home</div><div class=post><h2>Title {0}</h2><div class=lead>Lead {0}</div><div class=body>{1}</div></div>"
    assert _texts(spark, [page.format(k, prose(k, 50)) for k in range(12)]) == [f"Title {k} Lead {k} {prose(k, 50)}" for k in range(12)]


def test_unclosed_and_stray_tags():
    paths, blocks = read_blocks("</div><div class='x1'><p>a<p>b</section></div><script>never closed <p>no")
    assert paths == ["/div[x#]"] and [b.text for b in blocks] == ["a", "b"]


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_omitted_end_tags_hide_no_text():
    def text(page):
        return " ".join(b.text for b in read_blocks(page)[1])

    assert text("<html><head><title>T</title><script>'<p>no'</script><body><p>all</body>") == "all"
    assert text("<head><meta charset=utf-8><title>T</title><p>all") == "all"
    assert text("<p>a <svg class='i' /> b<p>c <svg><path d=''/></svg> d") == "a b c d"
    assert text("<p>a <svg><text>no</text><p>b <svg></svg> c") == "a b c"
    assert text("<p>a <object data=x> b<p>c <iframe src='x'/> d") == "a b c d"


def test_quotes_count_only_in_values():
    def text(page):
        return [b.text for b in read_blocks(page)[1] if not b.aside]

    assert text("<p title=it's>Hello there</p><p>It's late > now</p>") == ["Hello there", "It's late > now"]
    assert text("""<p title="a > b" class = 'c>d'>one</p><p "x>two</p>""") == ["one", "two"]
    assert text('<p>one</p><a href="never closed>two</a><p>three</p>') == ["one", "two", "three"]
    assert text("1 < 2 <3 << <p>4") == ["1 < 2 <3 <<", "4"]


def test_unclosed_quotes_take_linear_time():
    start = time.process_time()
    for end in ("", ">", '">'):
        read_blocks('<a x="1 ' * 130_000 + end)
    read_blocks("<!-- " * 200_000)
    assert time.process_time() - start < 10


def test_parts_of_an_article_are_told_by_whole_names(spark):
    page = """<article><div class="post-header"><h1>Title {0}</h1></div><section id="side-effects"><p>{1}</p></section>
    <p class="advert">Buy<p>More {0} <span class="ad">now</span> text<ul><li class="comment">Nice!<li>Point {0}</ul>
    <button>Send</button><label>Name</label></article>"""
    assert _texts(spark, [page.format(k, prose(k, 30)) for k in range(3)]) == [f"Title {k} {prose(k, 30)} More {k} text Point {k}" for k in range(3)]


def test_boxes_that_every_page_repeats_are_template(spark):
    page = "<div class=box>Join our club of readers</div><div class=post><h2>Title {0}</h2><div class=part>Summary</div><div class=body>{1}</div></div><div>Made in the north</div>"
    assert _texts(spark, [page.format(k, prose(k, 50)) for k in range(12)]) == [f"Title {k} Summary {prose(k, 50)}" for k in range(12)]
    # One page alone, or copies of one page, tell nothing apart.
    assert _texts(spark, [page.format(1, "Same text")] * 2) == ["Join our club of readers Title 1 Summary Same text Made in the north"] * 2
