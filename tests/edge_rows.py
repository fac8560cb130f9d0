"""Small invented catalog rows (made up for the tests) covering cleaning and modeling edges."""

EDGE_SCHEMA = ("id bigint, brand string, category string, name string, size string, rating double, "
               "number_of_reviews bigint, love bigint, price double, value_price double, exclusive bigint")

NAN = float("nan")

EDGE_ROWS = [
    (1, "  Acme ", "Perfume", " Rose Mist ", "50 mL", 4.5, 10, 200, 80.0, 100.0, 0),
    (2, "ACME", "perfume ", "Duo", "3.4 oz/ 100 mL", 5.0, 1001, 2000, 30.0, 30.0, 1),
    (3, "Birch", "Serum", "Drops", "0.5 fl. oz.", 0.0, 5, 0, 10.0, 0.0, 2),
    (4, "Birch", "Serum", "Kit", "no size", 3.0, 1, 3, 12.0, 10.0, None),
    (4, "Birch", "Mask", "Kit B", "30 g", 4.0, None, 7, 12.0, None, 0),
    (5, "  ", "Mask", None, "Dozen", 2.0, 0, 5, 0.0, 9.0, 0),
    (6, None, "Mask", "x", "1 oz", 4.0, 1, 1, 5.0, 5.0, 0),
    (7, "Cedar", None, "x", "1 oz", 4.0, 1, 1, 5.0, 5.0, 0),
    (8, "Cedar", "Mask", "x", "1 oz", None, 1, 1, 5.0, 5.0, 0),
    (9, "Cedar", "Mask", "x", "1 oz", 4.0, 1, 1, None, 5.0, 0),
    (10, "Cedar", "Mask", "x", "1 oz", 4.0, 1, 1, NAN, 5.0, 0),
    (11, "Cedar", "Mask", "x", "1 oz", NAN, 1, 1, 5.0, 5.0, 0),
]

# id, brand, category, name, size_value, size_unit, exclusive, discount_percentage, review_density
EDGE_EXPECTED = {
    (1, "acme", "perfume", "Rose Mist", 50.0, "ml", False, 20.0, 0.05),
    (2, "acme", "perfume", "Duo", 3.41, "ml", True, 0.0, 0.501),
    (3, "birch", "serum", "Drops", None, "oz", True, None, None),
    (4, "birch", "serum", "Kit", None, None, None, -20.0, 0.333),
    (4, "birch", "mask", "Kit B", 30.0, None, False, None, None),
    (5, "", "mask", None, None, "oz", False, 100.0, 0.0),
}
