"""The map document: valid GeoJSON with a feature per station."""

import json

from railyard.operators.serving import delay_features, feature_collection, stations_with_metrics

PROPERTIES = [("id", "id"), ("service_count", "service-count"), ("average_delay", "average-delay")]


def _document(spark, rows):
    stations = spark.createDataFrame(rows, "tiploc string, latitude double, longitude double")
    analysis = spark.createDataFrame(
        [("AAA", 3, 1.5, 2.0)], "tiploc string, service_count long, delay_average double, delay_average_commute double"
    )
    features = delay_features(stations_with_metrics(stations, analysis))
    return json.loads(feature_collection(features, PROPERTIES).first().value)


def test_features_of_stations_with_and_without_analysis(spark):
    document = _document(spark, [("AAA", 51.5, -0.1), ('B"B', 52.0, 0.25)])
    assert document["type"] == "FeatureCollection"
    found = {f["properties"]["id"]: f for f in document["features"]}
    assert found["AAA"] == {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [-0.1, 51.5]},
        "properties": {"id": "AAA", "service-count": 3, "average-delay": 1.5},
    }
    assert found['B"B']["properties"] == {"id": 'B"B', "service-count": 0, "average-delay": 0.0}


def test_no_stations_give_an_empty_collection(spark):
    assert _document(spark, []) == {"type": "FeatureCollection", "features": []}
