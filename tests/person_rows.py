"""Parts of made-up person records for the tests."""


def address(country="Germany", zipcode="10115", city="Town", street="1 Road"):
    return (street, city, zipcode, country, "DE", 0.0, 0.0)
