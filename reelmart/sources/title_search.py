"""HTTP client for a JSON title search API."""

import json
from collections.abc import Callable, Mapping
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

# Takes a title and returns the top hit, with any of release_date, budget and revenue, or None if nothing matches.
# Raises ConnectionError if the service is unavailable. Implementations must be picklable and thread-safe.
TitleSearch = Callable[[str], Mapping | None]

# Auth and rate limit errors, which do not indicate whether the requested title exists.
_SERVICE_UNAVAILABLE_STATUSES = (
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.FORBIDDEN,
    HTTPStatus.TOO_MANY_REQUESTS,
)


def make_http_search(
    search_url: str,
    details_url: str | None = None,
    headers: Mapping[str, str] | None = None,
    timeout_seconds: float = 30,
) -> TitleSearch:
    """Create a TitleSearch backed by an HTTP API.

    ``search_url`` is a URL template with a ``{title}`` placeholder; it must return ``{"results": [hit, ...]}``.
    If budget and revenue require a separate request, pass ``details_url`` with a placeholder for the hit's ``{id}``.
    Pass credentials in ``headers``. An invalid API key raises ConnectionError, so it is never saved as "no hit".
    """

    def fetch_json(url: str) -> dict:
        try:
            with urlopen(
                Request(url, headers=dict(headers or {})), timeout=timeout_seconds
            ) as response:
                return json.load(response)
        except HTTPError as error:
            if error.code == HTTPStatus.NOT_FOUND:
                return {}
            if (
                error.code in _SERVICE_UNAVAILABLE_STATUSES
                or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
            ):
                raise ConnectionError(
                    f"The search service answered {error.code}"
                ) from error
            raise
        except (OSError, HTTPException) as error:
            raise ConnectionError(
                f"The search service did not answer: {error}"
            ) from error

    def search(title: str) -> Mapping | None:
        hits = fetch_json(search_url.format(title=quote(title, safe=""))).get("results")
        if not hits:
            return None
        details = (
            fetch_json(details_url.format(id=quote(str(hits[0]["id"]), safe="")))
            if details_url
            else {}
        )
        return hits[0] | details

    return search
