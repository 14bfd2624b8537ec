"""Pages with broken or deep markup, and articles whose names sound like surroundings. Made up for these tests."""

import time

from kvartal.llm.pages import main_text

TEXT = "The river rose overnight, and by noon, the lower road was closed to everyone but the farmers."


def test_markup_that_no_one_closed():
    for odd in ("<![ if !IE]>", "arr<![0]", "<![foo[x]]>", "<![CDATA[ x ]]>", "<!-", "<!DOCTYPE", "</>", "<a ", "&#xFFFFFFFF;"):
        assert TEXT in main_text(f"<article><p>{TEXT}</p>{odd}</article>")
    started = time.monotonic()
    assert TEXT in main_text("<div>" * 5000 + f"<p>{TEXT}</p>")
    assert main_text("<div>word " * 3000).count("word") == 3000
    assert time.monotonic() - started < 20


def test_names_inside_an_article():
    body = ['<h2 id="social-impact">Social impact</h2>', '<section id="related-work"><p>Earlier floods</p></section>', '<pre>x = 1 <span class="token comment"># one</span></pre>',
            '<p>Down <span id="share-price">3 %</span> today</p>']
    assert main_text(f"<article><p>{TEXT}</p>{''.join(body)}<div class='comments'>First!</div></article>").split("\n") == [
        TEXT, "Social impact", "Earlier floods", "x = 1 # one", "Down 3 % today"]
    assert main_text(f"<main><article><p>{TEXT}</p></article><article><p>{TEXT} Again.</p></article></main>").split("\n") == [TEXT, f"{TEXT} Again."]
