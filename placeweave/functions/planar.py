"""SQL expression builders for planar geometry, in degrees and without antimeridian wrapping.

A bounding box is a struct with inclusive bounds ``xmin``, ``xmax``, ``ymin`` and ``ymax``. An edge is a struct with
``x1``, ``y1``, ``x2`` and ``y2``. Point coordinates come from the ``lon`` and ``lat`` columns unless specified.
"""


def make_bbox(
    xmin: str = "xmin", xmax: str = "xmax", ymin: str = "ymin", ymax: str = "ymax"
) -> str:
    return (
        f"named_struct('xmin', {xmin}, 'xmax', {xmax}, 'ymin', {ymin}, 'ymax', {ymax})"
    )


def bbox_around(radius: float | str, lon: str = "lon", lat: str = "lat") -> str:
    """Return a bounding box covering every point within ``radius``, padded for rounding error."""
    padded_radius = f"(double({radius}) + 1e-9D)"
    return make_bbox(
        f"{lon} - {padded_radius}",
        f"{lon} + {padded_radius}",
        f"{lat} - {padded_radius}",
        f"{lat} + {padded_radius}",
    )


def points_bbox_agg() -> str:
    """Aggregate a group's points into their minimum bounding box."""
    return make_bbox("min(lon)", "max(lon)", "min(lat)", "max(lat)")


def bbox_union_agg(bbox: str) -> str:
    """Aggregate a group's bounding boxes into the smallest box that encloses them all."""
    return make_bbox(
        f"min({bbox}.xmin)",
        f"max({bbox}.xmax)",
        f"min({bbox}.ymin)",
        f"max({bbox}.ymax)",
    )


def bbox_contains_point(bbox: str, lon: str = "lon", lat: str = "lat") -> str:
    """Check whether the bounding box contains the point."""
    return f"({bbox}.xmin <= {lon} AND {lon} <= {bbox}.xmax AND {bbox}.ymin <= {lat} AND {lat} <= {bbox}.ymax)"


def bbox_contains_bbox(outer: str, inner: str) -> str:
    """Check whether ``outer`` fully contains ``inner``."""
    return (
        f"({outer}.xmin <= {inner}.xmin AND {inner}.xmax <= {outer}.xmax"
        f" AND {outer}.ymin <= {inner}.ymin AND {inner}.ymax <= {outer}.ymax)"
    )


def bboxes_intersect(a: str, b: str) -> str:
    """Check whether two bounding boxes share at least one point."""
    return f"({a}.xmin <= {b}.xmax AND {b}.xmin <= {a}.xmax AND {a}.ymin <= {b}.ymax AND {b}.ymin <= {a}.ymax)"


def length(dx: str, dy: str) -> str:
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def distance(a: str, b: str) -> str:
    """Return the Euclidean distance between two structs with ``lon`` and ``lat``."""
    return length(f"{a}.lon - {b}.lon", f"{a}.lat - {b}.lat")


def bbox_distance(a: str, b: str) -> str:
    """Return the minimum distance between two bounding boxes."""
    return length(
        f"greatest({a}.xmin - {b}.xmax, {b}.xmin - {a}.xmax, 0D)",
        f"greatest({a}.ymin - {b}.ymax, {b}.ymin - {a}.ymax, 0D)",
    )


def farthest_corner_distance(bbox: str) -> str:
    """Return the distance from the point to the farthest corner of a bounding box."""
    return length(
        f"greatest(lon - {bbox}.xmin, {bbox}.xmax - lon)",
        f"greatest(lat - {bbox}.ymin, {bbox}.ymax - lat)",
    )


def orientation(edge: str, x: str = "lon", y: str = "lat") -> str:
    """Return a positive value if the point is left of the edge, negative if right, and zero if collinear."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def edge_distance(edge: str) -> str:
    """Return the distance from the point to an edge; exactly zero if the point is on the edge."""
    dx = f"{edge}.x2 - {edge}.x1"
    dy = f"{edge}.y2 - {edge}.y1"
    from_start = (f"lon - {edge}.x1", f"lat - {edge}.y1")
    from_end = (f"lon - {edge}.x2", f"lat - {edge}.y2")
    return f"""CASE
        WHEN ({from_start[0]}) * ({dx}) + ({from_start[1]}) * ({dy}) <= 0 THEN {length(*from_start)}
        WHEN ({from_end[0]}) * ({dx}) + ({from_end[1]}) * ({dy}) >= 0 THEN {length(*from_end)}
        ELSE abs({orientation(edge)}) / {length(dx, dy)} END"""


def ring_covers(edges: str) -> str:
    """Check whether the point lies inside or on a ring given as an array of edges."""
    crosses_ray = f"(edge.y1 > lat) != (edge.y2 > lat) AND ({orientation('edge')} > 0) = (edge.y2 > edge.y1)"
    on_edge = f"{edge_distance('edge')} = 0"
    return f"(size(filter({edges}, edge -> {crosses_ray})) % 2 = 1 OR exists({edges}, edge -> {on_edge}))"


def edge_bbox(edge: str) -> str:
    xs = f"{edge}.x1, {edge}.x2"
    ys = f"{edge}.y1, {edge}.y2"
    return make_bbox(
        f"least({xs})", f"greatest({xs})", f"least({ys})", f"greatest({ys})"
    )


def edges_intersect(a: str, b: str) -> str:
    """Check whether two edges share at least one point."""

    def straddles(edge: str, other: str) -> str:
        return f"sign({orientation(edge, f'{other}.x1', f'{other}.y1')}) * {orientation(edge, f'{other}.x2', f'{other}.y2')} <= 0"

    return f"({bboxes_intersect(edge_bbox(a), edge_bbox(b))} AND {straddles(a, b)} AND {straddles(b, a)})"
