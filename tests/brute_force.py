"""Brute-force Python reference implementations for results that SQL can't express."""

import csv
import html
import io
import re
from collections import Counter, defaultdict

from talentlens.schemas import SKILL_QUESTIONS, answer_column
from talentlens.sources.pages import DEFAULT_SITE
from tests.support import read_records


def dictionary(data_dir):
    return {
        row["alias"]: row["canonical"]
        for row in read_records(data_dir, "skill_aliases")
    }


def split_answer_tokens(answer):
    return (
        [token.strip().lower() for token in answer.split(";")]
        if answer is not None
        else []
    )


def respondents(data_dir):
    """Return every survey response with a sorted list of its distinct ``skills``."""
    aliases, responses = dictionary(data_dir), []
    for row in read_records(data_dir, "survey_responses"):
        tokens = {
            token
            for name in SKILL_QUESTIONS
            for token in split_answer_tokens(row[answer_column(name)])
        }
        responses.append(
            row
            | {"skills": sorted({aliases[token] for token in tokens & set(aliases)})}
        )
    return responses


def annual_salary_usd(respondent):
    try:
        salary = float(respondent["converted_comp_yearly"])
    except (TypeError, ValueError):
        return None
    return salary if abs(salary) < float("inf") else None


def skills_by_offer_id(data_dir):
    """Map offer IDs in the link table to skill names, ignoring unknown skill IDs."""
    skill_names = {row["id"]: row["name"] for row in read_records(data_dir, "skills")}
    offer_skills = defaultdict(set)
    for link in read_records(data_dir, "job_offer_skills"):
        if link["skill_id"] in skill_names:
            offer_skills[link["job_offer_id"]].add(skill_names[link["skill_id"]])
    return dict(offer_skills)


def offers_with_skills(data_dir):
    offer_skills = skills_by_offer_id(data_dir)
    offers = read_records(data_dir, "job_offers")
    return [
        offer | {"skills": offer_skills.get(offer["id"], set())} for offer in offers
    ]


def read_survey_records(data_dir, kind):
    """Yield each survey file's path, year and records, parsed with the ``csv`` module."""
    for file in read_records(data_dir, "landed_files"):
        year_matches = re.findall(r"\d{4}", file["path"].rpartition("/")[2])
        if file["kind"] == kind and (year_matches or kind == "survey_latest"):
            buffer = io.StringIO(file["content"].removeprefix("\ufeff"), newline="")
            year = 2025 if kind == "survey_latest" else int(year_matches[0])
            yield file["path"], year, list(csv.DictReader(buffer))


# The test pages close every relevant tag, so regular expressions are enough to parse them.


def _clean_html(page):
    return re.sub(
        r"<!--.*?-->|<script>.*?</script>", "", page["html"] or "", flags=re.S
    )


def _text(markup, separator=""):
    fragments = (
        html.unescape(fragment).strip() for fragment in re.split(r"<[^>]*>", markup)
    )
    return separator.join(filter(None, fragments))


def _find_text_by_class(markup, tag, css_class):
    match = re.search(
        rf'<{tag} class="[^"]*{css_class}[^"]*">(.*?)</{tag}>', markup, re.S
    )
    return match and _text(match[1])


def _find_caption(markup, link, icon):
    icon_pos = markup.find(f'data-testid="{icon}"', *link.span())
    return (
        _find_text_by_class(markup[icon_pos:], "span", "bodySmall")
        if icon_pos >= 0
        else None
    )


def extract_course_cards(data_dir):
    """Return a (path, pos, url, title, domain, level, duration) tuple for each course card."""
    cards = []
    for page in read_records(data_dir, "course_pages"):
        markup = _clean_html(page) if page["kind"] == "listing" else ""
        links = re.finditer(
            r'<a [^>]*href="([^"]*/fr/paths/[^"]*)">(.*?)</a>', markup, re.S
        )
        for pos, link in enumerate(links):
            url = re.sub("^/", f"{DEFAULT_SITE.origin}/", html.unescape(link[1]))
            title = _find_text_by_class(link[2], "h3", "MuiTypography-h6")
            domain = _find_text_by_class(link[2], "span", "overline")
            level = _find_caption(markup, link, "SchoolIcon")
            months = re.findall(
                r"(\d+)\s*mois", _find_caption(markup, link, "TodayIcon") or ""
            )
            duration = int(months[0]) if months and int(months[0]) < 2**31 else None
            level = level and level.replace("\u00a0", " ")
            cards.append((page["path"], pos, url, title, domain, level, duration))
    return cards


def filter_and_deduplicate_cards(data_dir):
    """Map each URL to the title, domain, level and duration of its first valid card."""
    valid_cards = [
        card
        for card in extract_course_cards(data_dir)
        if card[3] and card[4] in DEFAULT_SITE.domains
    ]
    return {
        card[2]: card[3:]
        for card in sorted(valid_cards, key=lambda card: card[:2], reverse=True)
    }


def _extract_list_text(paragraph):
    bold = re.search(r"<strong>(.*?)</strong>", paragraph, re.S)
    if not bold:
        return _text(paragraph, " ")
    prefix_pattern = (
        r"(?is)^(?:.*?:|vous\s+(?:ma[îi]trisere[zs]|d[ée]couvrirez|apprendrez)\s*|.*)"
    )
    bold_text = re.sub(prefix_pattern, "", _text(bold[1]), count=1)
    remaining_text = _text(paragraph, " ").replace(_text(bold[1]), "")
    return ",".join(filter(None, [bold_text.strip(" ,"), remaining_text.strip(" :,")]))


def extract_course_tags(data_dir):
    """Map each course slug to its list of tags."""
    pages = sorted(
        read_records(data_dir, "course_pages"), key=lambda page: page["path"]
    )
    first_page_by_slug = {
        page["slug"]: page for page in reversed(pages) if page["kind"] == "detail"
    }
    first_page_by_slug.pop(None, None)
    tags = {}
    for slug, page in first_page_by_slug.items():
        aside = _clean_html(page).partition('<aside data-claire-semantic="warning">')[2]
        texts = map(
            _extract_list_text,
            re.findall(r"<p>(.*?)</p>", aside.partition("</aside>")[0], re.S),
        )
        candidates = (
            (text, re.findall(r"[^\s,;][^,;]*[^\s,;]", text)) for text in texts
        )
        tags[slug] = next(
            (tokens for text, tokens in candidates if "," in text or tokens[1:]), []
        )
    return tags


def tags_by_url(data_dir):
    """Map the URL of each valid, deduplicated card to its slug and tags."""
    tags = extract_course_tags(data_dir)
    slugs = {
        url: re.findall("[^/]+", url)[-1]
        for url in filter_and_deduplicate_cards(data_dir)
    }
    return {url: (slug, tags.get(slug, [])) for url, slug in slugs.items()}


def stored_training_skills(data_dir):
    """Map each stored training's URL to its skill names, ignoring unknown skill IDs."""
    skill_names = {row["id"]: row["name"] for row in read_records(data_dir, "skills")}
    links = Counter(
        tuple(link.values()) for link in read_records(data_dir, "training_skills")
    )
    return {
        training["url"]: {
            name
            for skill_id, name in skill_names.items()
            if links[training["id"], skill_id]
        }
        for training in read_records(data_dir, "trainings")
    }


def crawled_training_skills(data_dir):
    aliases = dictionary(data_dir)
    return {
        url: {aliases[tag.lower()] for tag in tags if tag.lower() in aliases}
        for url, (_, tags) in tags_by_url(data_dir).items()
    }


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def connected_components(edges):
    """Map each node to the minimum node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
