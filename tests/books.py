"""Reference implementation for the order book tests that replays updates sequentially."""

from collections.abc import Iterable, Iterator

from tests.tapes import Update, group_usable_rows

Book = dict[tuple[str, float], Update]


def replay_updates(updates: Iterable[Update]) -> Iterator[tuple[Update, float, Book]]:
    """Yield each valid update in feed order, with its amount delta and the market's resulting order book."""
    for market_updates in group_usable_rows(
        set(updates), lambda update: update.market
    ).values():
        book: Book = {}
        for update in sorted(
            market_updates, key=lambda update: (update.timestamp, update.update_id)
        ):
            level = (update.side, update.price)
            if update.is_snapshot:
                book = {
                    key: latest
                    for key, latest in book.items()
                    if latest.timestamp == update.timestamp
                }
            amount_delta = update.amount - (
                book[level].amount if level in book else 0.0
            )
            book = {
                key: latest
                for key, latest in (book | {level: update}).items()
                if latest.amount > 0
            }
            yield update, amount_delta, book


def get_sorted_levels(book: Book, side: str) -> list[tuple[float, float]]:
    """Return the (price, amount) levels for one side of the book, best price first."""
    return sorted(
        (
            (latest.price, latest.amount)
            for latest in book.values()
            if latest.side == side
        ),
        reverse=side == "bid",
    )
