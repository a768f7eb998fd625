"""Station catalog and geospatial queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwatch.operators import catalog, service
from dockwatch.operators.spatial import neighbours, rebalancing, service_areas, shortage
from dockwatch.schemas import SNAPSHOT_MESSAGES, STATION_HOURS, STATION_VERSIONS
from dockwatch.sources.dataset import Dataset


def _load_geolocated_stations(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.get_geolocated_stations(
        Dataset(spark, folder).documents(SNAPSHOT_MESSAGES)
    )


def station_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the station catalog: latest name, location, capacity and bike count, with observation timestamps."""
    return catalog.station_catalog(Dataset(spark, folder).documents(SNAPSHOT_MESSAGES))


def station_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write a versioned history of each station's name, location and capacity."""
    data = Dataset(spark, folder)
    return data.new_table(
        STATION_VERSIONS,
        catalog.build_attribute_history(data.documents(SNAPSHOT_MESSAGES)),
    ).read()


def station_service_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often rentals and returns were available, per station and day."""
    return service.compute_service_levels(
        Dataset(spark, folder).documents(SNAPSHOT_MESSAGES)
    )


def availability_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate current bikes and capacity into web map tiles at three zoom levels."""
    return catalog.aggregate_map_tiles(_load_geolocated_stations(spark, folder))


def nearest_stations_with_bikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each station's three nearest neighbours within 1 km that have a bike available."""
    return neighbours.nearest_with_bikes(_load_geolocated_stations(spark, folder))


def neighbour_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate availability at nearby stations to show whether they fill and empty together or can act as substitutes."""
    return neighbours.compute_neighbour_correlation(
        _load_geolocated_stations(spark, folder),
        Dataset(spark, folder).read(STATION_HOURS),
    )


def walkable_station_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group stations connected by short walks into service areas, and sum the bikes in each area."""
    return service_areas.service_areas(_load_geolocated_stations(spark, folder))


def shortage_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of walkable hops from each station to the nearest well-stocked station."""
    return shortage.shortage_depth(_load_geolocated_stations(spark, folder))


def rebalancing_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Propose bike transfers from stations with a surplus to nearby ones with a deficit, shortest distance first."""
    return rebalancing.rebalancing_moves(_load_geolocated_stations(spark, folder))
