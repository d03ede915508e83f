"""Reference implementations of the jobs that follow redirects, paginate feeds and crawl links."""

from collections import Counter, defaultdict

from tests.brute_force import basics as b


def _get_requested_urls(t):
    return {r.full_url.split("#")[0] for r in t.requests(b.READ_METHODS, True)}


def _starts(t, kind):
    rows = t.rows("start_urls")
    return [
        (s.start_id, s.url.split("#")[0])
        for s in rows
        if s.kind == kind and b.valid(s.url)
    ]


def _get_page_links(t):
    responses = [r for r in t.stored_copies().values() if b.valid(r.url)]
    html_by_url = {
        r.url: b.text(b.payload(r.body))
        for r in responses
        if b.media_type(r) == "text/html"
    }
    return {
        url: b.extract_links(url, html)
        for url, html in html_by_url.items()
        if html is not None
    }


def resolve_final_urls(t):
    for start_url in _get_requested_urls(t):
        url = start_url
        for n_redirects in range(21):
            resp = t.send(url)
            if not resp.answered:
                yield start_url, "failed", n_redirects, url, None, None
                break
            if b.get_redirect_target(url, resp) is None:
                is_cross_origin = b.origin(url) != b.origin(start_url)
                yield start_url, "answered", n_redirects, url, resp.status, is_cross_origin
                break
            url = b.get_redirect_target(url, resp)
        else:
            yield start_url, "too_many", 20, None, None, None


def trace_redirects(t):
    for start_url in _get_requested_urls(t):
        url, visited, state = start_url, [], "redirect"
        while state == "redirect":
            visited.append(url)
            resp = t.send(url)
            next_url = b.get_redirect_target(url, resp)
            stop_conditions = {
                "failed": not resp.answered,
                "final": next_url is None,
                "loop": next_url in visited,
                "too_many": len(visited) == 21,
            }
            state = next(
                (name for name, applies in stop_conditions.items() if applies),
                "redirect",
            )
            yield start_url, len(visited) - 1, url, resp.status, b.header(
                resp, "Location"
            ), next_url, state
            url = next_url


def group_moved_urls(t):
    latest_by_url = {
        r.url: r for r in t.log() if b.valid(r.url) and not b.is_failure(r.status)
    }
    redirects = {
        url: b.get_redirect_target(url, r, (301, 308))
        for url, r in latest_by_url.items()
    }
    neighbours = defaultdict(set)
    for url, target in redirects.items():
        if target is not None:
            neighbours[url].add(target)
            neighbours[target].add(url)
    for url in neighbours:
        component, frontier = set(), {url}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        final_urls = [node for node in component if redirects.get(node) is None]
        yield url, min(component), len(component), final_urls[0] if final_urls else None


def _iter_feed_pages(t, url):
    visited, state = set(), "more"
    while state == "more":
        visited.add(url)
        resp = t.send(url)
        doc = b.parse_json(resp.payload) if resp.status == 200 else None
        items = b.field(doc, list, "items")
        next_link = b.field(doc, str, "next")
        if items is None:
            state = "broken"
        elif not next_link:
            state = "last"
        elif b.resolve_url(url, next_link) in visited:
            state = "loop"
        yield len(visited), url, resp.status, items, state
        url = b.resolve_url(url, next_link or "")


def page_through_feeds(t):
    for start_id, start_url in _starts(t, "feed"):
        for page_number, url, status, items, state in _iter_feed_pages(t, start_url):
            yield start_id, page_number, url, status, (
                None if items is None else len(items)
            ), state


def sync_feed_items(t):
    for start_id, start_url in _starts(t, "feed"):
        valid_items = [
            (item, page_number)
            for page_number, _, _, items, _ in _iter_feed_pages(t, start_url)
            for item in items or ()
            if b.field(item, str, "sku") is not None
            and b.field(item, int, "rev") is not None
        ]
        for sku, versions in b.group(valid_items, lambda pair: pair[0]["sku"]):
            item, page_number = sorted(versions, key=lambda pair: pair[0]["rev"])[-1]
            if item.get("deleted") is not True:
                fields = (
                    item["rev"],
                    b.field(item, str, "name"),
                    b.field(item, float, "price"),
                )
                yield start_id, sku, *fields, page_number, len(versions)


def crawl_sites(t):
    parents = {url: None for _, url in _starts(t, "site")}
    frontier = sorted(parents)
    for depth in range(4):
        next_frontier = []
        for url in frontier:
            resp = t.send(url)
            targets = [b.get_redirect_target(url, resp) or ""]
            if resp.status == 200 and b.media_type(resp) == "text/html":
                targets = b.extract_links(url, b.text(resp.payload) or "")
            targets = {
                target
                for target in targets
                if target.startswith(("http://", "https://"))
            }
            yield url, depth, parents[url], resp.status, len(targets)
            for target in targets - parents.keys():
                parents[target] = url
                next_frontier.append(target)
        frontier = sorted(next_frontier)


def find_broken_links(t):
    pages = _get_page_links(t)
    n_pages = Counter(link for links in pages.values() for link in set(links))
    for page, links in pages.items():
        for link, n_occurrences in Counter(links).items():
            status = t.send(link, "HEAD", follow=True).status
            if status is None or status >= 400:
                yield page, link, n_occurrences, status, n_pages[link]


def rank_pages_by_links(t):
    pages = _get_page_links(t)
    edges = {
        url: {link for link in links if link in pages} - {url}
        for url, links in pages.items()
    }
    scores = {url: 1 / len(pages) for url in pages}
    for _ in range(20):
        dangling = sum(scores[url] for url in pages if not edges[url])
        contributions = Counter()
        for url, targets in edges.items():
            contributions.update(
                {target: scores[url] / len(targets) for target in targets}
            )
        scores = {
            u: (0.15 + 0.85 * dangling) / len(pages) + 0.85 * contributions[u]
            for u in pages
        }
    in_degree = Counter(target for targets in edges.values() for target in targets)
    return [(url, in_degree[url], len(edges[url]), scores[url]) for url in pages]
