"""Scripted stand-ins for the person service, so fetch tests need no network.

Every person in these responses is made up for the tests.
"""

import json


def person(i: int) -> dict:
    return {
        "id": 1000 + i,
        "firstname": f"Test{i}",
        "lastname": "Person",
        "email": f"test{i}@gmail.com",
        "phone": "000",
        "birthday": "1990-01-01",
        "gender": "male",
        "address": {"street": "1 Road", "city": "Town", "zipcode": "10115", "country": "Germany",
                    "country_code": "DE", "latitude": 1.0, "longitude": 2.0},
        "website": None,
    }


def page_body(seed: int, quantity: int) -> str:
    return json.dumps({"status": "OK", "code": 200, "seed": seed,
                       "data": [person(seed * quantity + k) for k in range(quantity)]})


class FlakyService:
    """Seed 1 fails twice before answering; seed 2 never answers usefully; the rest answer at once."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url, params, timeout):
        seed = params["_seed"]
        n = self.calls.get(seed, 0) + 1
        self.calls[seed] = n
        if seed == 1 and n == 1:
            raise TimeoutError("no response within 20.0 s")
        if seed == 1 and n == 2:
            return 503, "<html>busy</html>"
        if seed == 2:
            return (200, '{"status": "OK", "data": [') if n < 3 else (429, '{"error": "slow down"}')
        return 200, page_body(seed, params["_quantity"])


def no_sleep(seconds):
    return None
