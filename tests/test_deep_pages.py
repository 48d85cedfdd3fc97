"""Pages far into the catalog equal those cut from the whole sorted list, on products made up for this test."""

import pytest

from shopworks.operators import catalog
from shopworks.sources.schemas import SCHEMAS


@pytest.fixture(scope="module")
def products(spark):
    made = {
        "price": "CASE WHEN id % 3 = 0 THEN 9.99 WHEN id % 50 <> 1 THEN id % 700 END", "created_at": "timestamp'2025-01-01' + make_interval(0, 0, 0, id % 90)",
        "name": "concat(if(id % 2 = 0, 'Cup ', 'cup '), id % 400)", "stock": "5", "is_featured": "false", "gender": "'men'", "category_id": "1",
    }
    columns = [f"cast({made.get(f.name, 'id' if f.name == 'id' else 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in SCHEMAS["products"].fields]
    return spark.range(1, 5001).selectExpr(*columns).repartition(4, "id").checkpoint()


@pytest.mark.parametrize("sort", ["price_asc", "price_desc", "name_desc", "newest", "name"])
def test_deep_pages(products, sort, monkeypatch):
    whole = catalog.catalog_page(products, sort=sort, page=1, size=5000).orderBy("position").collect()
    monkeypatch.setattr(catalog, "MAX_SKIPPED", 40)
    for page in (5, 130, 417):
        found = catalog.catalog_page(products, sort=sort, page=page, size=12).orderBy("position").collect()
        assert found == whole[(page - 1) * 12 : page * 12]
    assert catalog.catalog_page(products, sort=sort, page=900, size=12).isEmpty()
