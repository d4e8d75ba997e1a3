"""HTML builders for a small synthetic statistics site and odds site."""

from datetime import datetime, timedelta
from itertools import count

_fetch_ids = count(1)


def fetch(url: str, html: str | None, hour: float = 0) -> dict:
    return {
        "fetch_id": next(_fetch_ids),
        "url": url,
        "fetched_at": datetime(2025, 1, 1) + timedelta(hours=hour),
        "html": html,
    }


def index_page(*card_urls: str) -> str:
    return "".join(
        f'<a class="b-link b-link_style_black" href="{card_url}">Gala</a>'
        for card_url in card_urls
    )


def card_page(date_text: str, *fight_ids: str) -> str:
    links = "".join(
        f'<a href="fight-details/{fight_id}">result</a>' for fight_id in fight_ids
    )
    return f'<ul><li class="b-list__box-list-item">Date: {date_text}<li>Location: Somewhere</ul>{links}'


def fight_page(
    result: str = "W", knockdowns: int = 1, knockdowns_by_round: tuple[int, ...] = (1,)
) -> str:
    def render_row(knockdown_count: int) -> str:
        fighter_1_stats = [
            "Ann Lee",
            knockdown_count,
            "20 of 40",
            "50%",
            "30 of 60",
            "0 of 0",
            "---",
            0,
            0,
            0,
        ]
        fighter_2_stats = [
            "Bea Cruz",
            0,
            "10 of 30",
            "33%",
            "15 of 50",
            "1 of 4",
            "25%",
            2,
            1,
            0,
        ]
        return "<tr>" + "".join(
            f"<td><p>{a}</p>  <p>{b}</p>"
            for a, b in zip(fighter_1_stats, fighter_2_stats, strict=True)
        )

    return f"""
        <div class="b-fight-details__persons"><i>{result}</i> Ann Lee</div>
        <i class="b-fight-details__fight-title"> Women's Flyweight Bout </i>
        <div><p class="b-fight-details__text">
            <i><i>Method:</i> <i>Decision - Split</i></i> <i><i>Round:</i> 3</i> <i><i>Time:</i> 5:00</i>
            <i><i>Time format:</i> 3 Rnd (5-5-5)</i> <i><i>Referee:</i> </i>
        <p class="b-fight-details__text"><i>Referee: not in a first child</i></div>
        <table>{render_row(knockdowns)}</table>
        <table>{"".join(f"<tr><th colspan=10>Round{render_row(knockdown_count)}" for knockdown_count in knockdowns_by_round)}</table>"""


def search_page(*hits: tuple[str, str]) -> str:
    return '<div id="page-content">' + "".join(
        f'<a href="{href}">{name}</a>' for name, href in hits
    )


def profile_page(*rows: str) -> str:
    containers = "<div class=flex-section><div class=flex-content-wrap><div id=page-wrapper><div id=page-container>"
    return f"{containers}<table id=team-stats-container>" + "".join(
        f"<tr><td>{row.replace('|', '<td>')}" for row in rows
    )
