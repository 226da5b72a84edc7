"""Small input tables covering the data quality issues and skew that the jobs must handle.

All data is synthetic, including the deliberately malformed CSV files.
"""

from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

HOT_USER = 5_000_000_007
HOT_MOVIE = 3_000_000_019
UNLISTED_MOVIE = 404
USERS = [-9, 0, 2**63 - 1, *range(10, 1800, 9)]
NEW_USERS = [-20, 11, *range(6_000_000_000, 6_000_000_020)]
MOVIES = [-5, 0, 2**62, HOT_MOVIE, *range(100, 4500, 100)]
NEW_MOVIES = [7, 4500, 9_000_000_000]

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TITLES = [
    None,
    "",
    "Harbour (1999)",
    "harbour (1999)",
    "Harbour (1999) ",
    'The "Long", Way (2004)',
    "Caf\u00e9 (2010)",
    "Cafe\u0301 (2010)",
    "\uff21 (2001)",
    "\U0001f3ac (2001)",
]
GENRES = [
    "Drama",
    "Drama|Musical",
    "Music",
    "Drama|Drama||Neo-Noir|",
    "drama|Noir",
    " Comedy|Kids (6+)",
    "Comedy|Melodrama",
    "Drama|it's `a.b`\\|title",
    None,
    "",
    "||",
]
TAGS = [
    "slow",
    "Slow ",
    " SLOW",
    "\tslow",
    "ÉTÉ",
    "été",
    "NA",
    "",
    "  ",
    None,
    "two\nlines",
]

RATINGS_HEADER = "userId,movieId,rating,timestamp"
CSV_FILES = [
    ("ratings", None),
    ("ratings", ""),
    ("ratings", "\ufeff"),
    ("ratings", "\n\r\n"),
    ("ratings", RATINGS_HEADER),
    ("ratings", "userid,movieId,rating,timestamp\n1,2,3,4\n"),
    ("ratings", " userId,movieId,rating,timestamp\n1,2,3,4\n"),
    (
        "ratings",
        f"\ufeff\r\n{RATINGS_HEADER}\r\n1,0,4.5,0\r\n\r\n1,0,4.5,0\r\n2,200,-1,9999999999",
    ),
    (
        "ratings",
        'note,"rating",timestamp,movieId,userId\n"a,\n""b""","3",7,200,007\n,,,,\n',
    ),
    (
        "ratings",
        f'{RATINGS_HEADER}\n"","","",""\n1,2,3\n1,2,3,4,\n \n""\n{RATINGS_HEADER}\n',
    ),
    (
        "ratings",
        f"{RATINGS_HEADER}\n-1,2,3,4\n1,2,.5,4\n1,2,5.,4\n1,2,1e1,4\n1,2,NaN,4\n1, 2,3,4",
    ),
    (
        "ratings",
        f'{RATINGS_HEADER}\n{"9" * 18},1,1,1\n{"9" * 19},1,1,1\n1,1,1,{"1" * 11}\n',
    ),
    ("ratings", f'{RATINGS_HEADER}\n"1\n",2,3,4\n\u0661,2,3,4\n'),
    ("ratings", RATINGS_HEADER),
    ("tags", RATINGS_HEADER),
    ("Ratings", RATINGS_HEADER),
    ("links", None),
    (
        "movies",
        'movieId,title,genres\n100,"Comma, ""quote""\r\nand break ",A|B\n200,"""",\n',
    ),
    (
        "movies",
        "genres,title,movieId\nDrama,First,7\nMusic,Second,7\nDrama,No id,\nDrama,Bad,x7\n",
    ),
    (
        "movies",
        "movieId,title,genres\n300,Harbour (1999),Musical\n0,,Drama|Musical\n8,a,b,c\n",
    ),
    (
        "movies",
        "movieId,title,genres\n300,Overtaken,Drama\n-5,,Drama\n500,back\\slash,null\n",
    ),
    ("movies", f"movieId,title,genres\n{2**62 // 10},{'x' * 20_000},Drama\n"),
    (
        "tags",
        'userId,movieId,tag,timestamp\n1,100,"one\n\n""two""",5\n1,100,NA,5\n1,100, ,5\n',
    ),
    (
        "tags",
        'tag,userId,movieId,timestamp\n"ends in \\",1,2,3\n#hash,1,2,3\n\ufeffmark,1,2,x\n',
    ),
]


def tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = Random(7)
    titles = [
        *EDGE_CASE_TITLES,
        *["Remake (2020)"] * 16,
        *(f"Film {i} (2015)" for i in range(30)),
    ]
    movies = [
        (movie, titles[i], GENRES[i % len(GENRES)])
        for i, movie in enumerate([*MOVIES, 4500, 4600])
    ]
    ratings = _generate_log_rows(rng, USERS, [*MOVIES, UNLISTED_MOVIE], 2400)
    ratings += [(1, 100, None, None), (2, None, 3.0, None), (None, 405, 3.0, None)]
    new_ratings = _generate_log_rows(
        rng, USERS[::3] + NEW_USERS, MOVIES + NEW_MOVIES, 400
    )
    return {
        "ratings": ratings,
        "new_ratings": [*new_ratings, *ratings[:30], (1, 100, 2.0, None)],
        "movies": movies,
        "movie_tags": [
            (user, movie, rng.choice([*TAGS, *"abcdefghijkl"]), timestamp)
            for user, movie, _, timestamp in ratings[::4]
        ],
        "csv_files": _build_csv_files(ratings, movies),
        "requests": _build_requests(titles),
        "user_vectors": _vectors(rng, [*USERS[:150], HOT_USER, 3]),
        "movie_vectors": _vectors(rng, [*MOVIES[:-4], UNLISTED_MOVIE, 4600]),
        "dense_layers": [
            (
                layer_no,
                n_in,
                n_out,
                _generate_exact_floats(rng, n_in * n_out, 256),
                _generate_exact_floats(rng, n_out, 32),
            )
            for layer_no, (n_in, n_out) in enumerate(
                pairwise([10, 128, 32, 1]), start=1
            )
        ][::-1],
    }


def _generate_log_rows(
    rng: Random, users: list[int], movies: list[int], size: int
) -> list[tuple]:
    """Generate rating rows skewed by a hot user and a hot movie, with duplicates and nulls."""
    popularity = [1 / (5 + rank) for rank in range(len(movies))]
    rating_values = [half_stars / 2 for half_stars in range(1, 11)] * 5 + [
        0.0,
        -1.0,
        3.75,
        10.0,
    ]
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2015, 12, 31, 23, 59, 59, 999_999),
    ]
    timestamps += [
        datetime(2018, 1, 1) + timedelta(days=40 * step) for step in range(30)
    ]

    def make_row(user: int | None = None, movie: int | None = None) -> tuple:
        user = user or rng.choice(users)
        movie = movie or rng.choices(movies, popularity)[0]
        values = user, movie, rng.choice(rating_values), rng.choice(timestamps)
        return tuple(None if rng.random() < 0.02 else value for value in values)

    rows = [make_row() for _ in range(size)]
    rows += [make_row(user=HOT_USER) for _ in range(size // 2)]
    rows += [make_row(movie=HOT_MOVIE) for _ in range(size // 2)]
    rows += [(HOT_USER, HOT_MOVIE, 4.0, timestamps[-1])] * (size // 40)
    rng.shuffle(rows)
    return rows


def _build_csv_files(ratings: list[tuple], movies: list[tuple]) -> list[tuple]:
    rating_lines = [f"{user},{movie},{rating},60" for user, movie, rating, _ in ratings]
    movie_lines = [
        f"{movie},{title},{genres or ''}" for movie, title, genres in movies[10:]
    ]
    files = [
        *CSV_FILES,
        ("ratings", "\n".join([RATINGS_HEADER, *rating_lines])),
        ("movies", "\r\n".join(["movieId,title,genres", *movie_lines])),
    ]
    return [
        (10 * i - 50, feed, datetime(2025, 2, 1, 23 - i // 2), text)
        for i, (feed, text) in enumerate(files)
    ]


def _build_requests(titles: list[str | None]) -> list[tuple]:
    users = [*USERS[::6], *[HOT_USER] * 20, 1, 2, 3, 999_999]
    genres = [
        "Drama",
        "drama",
        "Music",
        "Noir",
        " Comedy",
        "Comedy",
        "Kids (6+)",
        "Mus",
        "",
        None,
    ]
    requests = [(user, None, None, None) for user in users]
    requests += [
        (None, title, None, None) for title in [*titles[:30], "Nowhere (1900)"]
    ]
    requests += [
        (None, None, genre, n) for genre in genres for n in (None, -1, 0, 2, 2**31 - 1)
    ]
    requests += [(USERS[1], "Remake (2020)", "Drama", 3)]
    rows = [(i, datetime(2025, 1, 1), *fields) for i, fields in enumerate(requests)]
    return rows + rows[::5] + rows[-1:] * 80


def _vectors(rng: Random, ids: list[int]) -> list[tuple]:
    """Generate random vectors; the first twelve are identical and the next ``dot_vec`` is zero."""
    pairs = [
        (_generate_exact_floats(rng, 5, 16), _generate_exact_floats(rng, 5, 16))
        for _ in ids
    ]
    pairs[:13] = [*pairs[:1] * 12, ([0.0] * 5, pairs[12][1])]
    return [(key, *pair) for key, pair in zip(ids, pairs)]


def _generate_exact_floats(rng: Random, count: int, denominator: int) -> list[float]:
    """Generate floats with a power-of-two denominator, so sums are exact in any order."""
    return [rng.randint(-24, 32) / denominator for _ in range(count)]
