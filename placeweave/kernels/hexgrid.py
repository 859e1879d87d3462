"""Vectorized H3 indexing: convert points to cell ids, and cell ids to centres and boundaries.

Each icosahedron face is projected onto a plane, with points represented as complex numbers. The face is the
triangle with vertices 2, 2w and 2w^2, where w = exp(2*pi*i/3), and the base cell centres are the lattice
points a + b*w for integers a and b. Each finer resolution scales the lattice by 2 - w or 3 + w alternately, so
the digits of a cell id are the remainders of dividing by these two numbers.
"""

import numpy as np

from placeweave.kernels.arrays import cross

# The H3 icosahedron. Per face, in radians: latitude and longitude of its centre, and azimuth of its first axis.
FACES = np.array(
    [
        (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
        (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
        (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
        (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
        (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
        (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
        (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
        (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
        (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
        (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
        (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
        (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
        (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
        (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
        (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
        (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
        (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
        (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
        (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
        (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
    ]
)

# Home face of each H3 base cell, from north to south. A cell's digits are relative to this face's axes.
HOME_FACES = (
    1,
    2,
    1,
    2,
    0,
    1,
    1,
    2,
    0,
    2,
    1,
    1,
    3,
    3,
    11,
    4,
    0,
    6,
    0,
    2,
    7,
    2,
    0,
    6,
    10,
    6,
    3,
    11,
    4,
    3,
    0,
    4,
    5,
    0,
    7,
    11,
    7,
    10,
    12,
    6,
    7,
    4,
    3,
    3,
    4,
    6,
    11,
    8,
    5,
    14,
    5,
    12,
    10,
    4,
    12,
    7,
    11,
    10,
    13,
    10,
    11,
    9,
    8,
    6,
    8,
    9,
    14,
    5,
    16,
    8,
    5,
    12,
    7,
    12,
    10,
    9,
    13,
    16,
    15,
    15,
    16,
    14,
    13,
    5,
    8,
    14,
    9,
    14,
    17,
    12,
    16,
    17,
    15,
    16,
    9,
    15,
    13,
    8,
    13,
    17,
    19,
    14,
    19,
    17,
    13,
    17,
    16,
    9,
    15,
    15,
    18,
    18,
    19,
    17,
    19,
    18,
    18,
    19,
    19,
    18,
    19,
    18,
)

# The H3 base cells centred on an icosahedron vertex.
PENTAGONS = (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)

# H3 digits counter-clockwise: around a hexagon from the first axis, and around a pentagon from its home face.
HEXAGON_DIGITS = (4, 6, 2, 3, 1, 5)
PENTAGON_DIGITS = (3, 5, 4, 6, 2)

SIXTH_ROOTS_OF_UNITY = np.exp(1j * np.pi / 3 * np.arange(6))
CUBE_ROOT_OF_UNITY = SIXTH_ROOTS_OF_UNITY[2]
EDGE_MIDPOINTS = -SIXTH_ROOTS_OF_UNITY[::2]
LATTICE_UNIT = (3 - 5**0.5) / 2


def points_to_cells(
    lon: np.ndarray, lat: np.ndarray, resolutions: list[int]
) -> list[np.ndarray]:
    """Return the id of the cell containing each point, as one array per resolution."""
    face, plane = _project(lon, lat)
    return [
        _encode(face, *_nearest_lattice_point(plane * _SCALES[res]), res)
        for res in resolutions
    ]


def find_boundary_outliers(
    lon: np.ndarray, lat: np.ndarray, resolutions: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cell ids of points not clearly inside their cell's straight-edged lon/lat polygon.

    A straight lon/lat edge has curvature at most 1.1 tan(lat), so it deviates from the true edge by less than
    0.1 tan(lat) times the squared cell spacing. Only points within 2.5 times that distance of an edge are tested.
    """
    (face, plane), outliers = _project(lon, lat), []
    for res in resolutions:
        spacing = LATTICE_UNIT / abs(_SCALES[res])
        scaled = plane * _SCALES[res]
        a, b = _nearest_lattice_point(scaled)
        offset = scaled - a - b * CUBE_ROOT_OF_UNITY
        dx, dy = np.abs(offset.real), np.abs(offset.imag)
        edge_distance = 0.5 - np.maximum(dx, dx / 2 + dy * CUBE_ROOT_OF_UNITY.imag)
        curvature = np.tan(np.minimum(np.radians(np.abs(lat)) + 2 * spacing, np.pi / 2))
        candidates = np.flatnonzero(edge_distance <= spacing * curvature / 4 + 1e-6)
        cells = _encode(face[candidates], a[candidates], b[candidates], res)
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        points, is_vertex = cell_boundaries(unique_cells)
        ring = np.where(is_vertex, points, np.roll(points, 1, axis=1))
        edges = (np.roll(ring, -1, axis=1) - ring)[inverse]
        orientation = cross(
            edges, (lon[candidates] + 1j * lat[candidates])[:, None] - ring[inverse]
        )
        is_outlier = ((orientation < 1e-12) & (edges != 0)).any(axis=1)
        outliers.append((candidates[is_outlier], cells[is_outlier]))
    return tuple(map(np.concatenate, zip(*outliers)))


def cell_centres(cells: np.ndarray) -> np.ndarray:
    """Return the centre of each cell as lon + i*lat."""
    face, centre, _ = _decode(cells)
    return _to_lon_lat(_unproject(face, centre))


def cell_boundaries(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return twelve boundary points per cell, counter-clockwise as lon + i*lat, and a mask of the actual vertices.

    Even indices are cell corners. An odd index is a vertex only where a cell edge crosses an icosahedron edge.
    """
    points, is_vertex = _boundary_vectors(cells)
    return _to_lon_lat(points), is_vertex


def neighbours(cells: np.ndarray, res: int) -> np.ndarray:
    """Return the six cells adjacent to each cell. For a pentagon, one of its five neighbours is duplicated."""
    face, centre, _ = _decode(cells)
    corners = _boundary_vectors(cells)[0][:, ::2]
    reflected = _to_lon_lat(
        corners + np.roll(corners, -1, axis=1) - _unproject(face, centre)[:, None]
    )
    adjacent = points_to_cells(reflected.real.ravel(), reflected.imag.ravel(), [res])[
        0
    ].reshape(-1, 6)
    is_pentagon = _is_on_corner(centre)
    adjacent[is_pentagon, 5] = adjacent[is_pentagon, 0]
    return adjacent


def _project(lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest face and its gnomonic projection onto that face's plane."""
    direction = _to_vector(np.radians(lon), np.radians(lat))
    face = np.argmax(direction @ _CENTRES.T, axis=1)
    plane = np.einsum("ij,ij->i", direction, _AXES.take(face, axis=0))
    plane /= (
        np.einsum("ij,ij->i", direction, _CENTRES.take(face, axis=0)) * LATTICE_UNIT
    )
    return face, plane


def _encode(face: np.ndarray, a: np.ndarray, b: np.ndarray, res: int) -> np.ndarray:
    # Two resolution steps scale by 7, so digits are computed in pairs. Odd resolutions start from the centre child.
    if res % 2:
        a, b = 3 * a - b, a + 2 * b
    pairs, leading_pair = [], np.zeros_like(a)
    for _ in range((res + 1) // 2):
        coarse_a, coarse_b = a // 7, b // 7
        remainder = (a - 7 * coarse_a) * 7 + b - 7 * coarse_b
        a = coarse_a + _CARRY_A.take(remainder)
        b = coarse_b + _CARRY_B.take(remainder)
        pairs.append(_DIGIT_PAIRS.take(remainder))
        leading_pair = np.where(pairs[-1], pairs[-1], leading_pair)
    rotation_offset = (
        _TURNS[face, a, b, np.where(leading_pair > 7, leading_pair >> 3, leading_pair)]
        * 64
    )
    digits = sum(
        _TURNED_PAIRS.take(rotation_offset + pair) << 6 * position
        for position, pair in enumerate(pairs)
    )
    unused_bits = 3 * (15 - res)
    header = 1 << 59 | res << 52 | (1 << unused_bits) - 1
    return (
        header | _BASE_CELLS[face, a, b] << 45 | digits >> 3 * (res % 2) << unused_bits
    )


def _decode(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode each cell id into a nearby face, the cell centre in that face's plane, and the resolution."""
    base_cell = cells >> 45 & 127
    digits = (cells[:, None] >> np.arange(42, -1, -3) & 7) % 7
    leading_digit = digits[np.arange(len(cells)), np.argmax(digits > 0, axis=1)]
    face, origin, rotation = _ORIGINS[base_cell, leading_digit].T
    offset = (_STEPS[digits] / _SCALES[1:]).sum(axis=1)
    return face.real.astype(np.int64), origin + offset * rotation, cells >> 52 & 15


def _boundary_vectors(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    face, centre, res = _decode(cells)
    is_pentagon = _is_on_corner(centre)
    first_corner = (
        np.where(is_pentagon, -centre / 2, 1)
        / (1 + SIXTH_ROOTS_OF_UNITY[1])
        / _SCALES[res]
    )
    corners = centre[:, None] + first_corner[:, None] * SIXTH_ROOTS_OF_UNITY
    start_dist = _distances_beyond_edges(corners) / np.abs(first_corner)[:, None, None]
    end_dist = np.roll(start_dist, -1, axis=1)
    crosses_edge = start_dist * end_dist < -1e-6
    fraction = np.divide(
        start_dist,
        start_dist - end_dist,
        out=np.zeros_like(start_dist),
        where=crosses_edge,
    ).max(axis=2)
    plane = np.stack(
        [corners, corners + (np.roll(corners, -1, axis=1) - corners) * fraction], axis=2
    )
    points = _unproject(face[:, None], plane.reshape(-1, 12))
    is_vertex = np.stack(
        [np.ones_like(fraction, bool), crosses_edge.any(axis=2)], axis=2
    ).reshape(-1, 12)

    # Build each pentagon by rotating its first edge about its centre five times.
    axis = _unproject(face[is_pentagon], centre[is_pentagon])[:, None]
    first_edge = points[is_pentagon, :2]
    along_axis = axis * (axis * first_edge).sum(axis=2, keepdims=True)
    for step in range(1, 6):
        angle = 2 * np.pi * step / 5
        rotated = (
            along_axis
            + (first_edge - along_axis) * np.cos(angle)
            + np.cross(axis, first_edge) * np.sin(angle)
        )
        points[is_pentagon, 2 * step : 2 * step + 2] = rotated
        is_vertex[is_pentagon, 2 * step : 2 * step + 2] = is_vertex[is_pentagon, :2] & (
            step < 5
        )
    return points, is_vertex


def _is_on_corner(plane: np.ndarray) -> np.ndarray:
    return np.abs(plane**3 - 8) < 1e-9


def _distances_beyond_edges(plane: np.ndarray) -> np.ndarray:
    """Return the signed distance from each point to the three edges of its face, positive outside."""
    return (plane[..., None] / EDGE_MIDPOINTS).real - 1


def _unproject(face: np.ndarray, plane: np.ndarray) -> np.ndarray:
    """Convert plane points to unit vectors, first mapping points outside their face onto the adjacent face."""
    distances = _distances_beyond_edges(plane)
    edge = distances.argmax(axis=-1)
    outside = distances.max(axis=-1) > 0
    remapped = EDGE_MIDPOINTS[_EDGE_BEHIND[face, edge]] * (
        2 - plane / EDGE_MIDPOINTS[edge]
    )
    return _plane_to_sphere(
        np.where(outside, _FACE_BEHIND[face, edge], face),
        np.where(outside, remapped, plane),
    )


def _plane_to_sphere(face: np.ndarray, plane: np.ndarray) -> np.ndarray:
    vector = (
        _CENTRES[face] + (_AXES[face].conj() * plane[..., None]).real * LATTICE_UNIT
    )
    return vector / np.linalg.norm(vector, axis=-1, keepdims=True)


def _to_vector(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    radius = np.cos(lat)
    return np.stack([radius * np.cos(lon), radius * np.sin(lon), np.sin(lat)], axis=-1)


def _to_lon_lat(vector: np.ndarray) -> np.ndarray:
    x, y, z = np.moveaxis(vector, -1, 0)
    return np.degrees(np.arctan2(y, x)) + 1j * np.degrees(np.arctan2(z, np.hypot(x, y)))


def _nearest_lattice_point(plane: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the integers a and b of the nearest point a + b*w, comparing the lattice rows below and above."""
    height = plane.imag / CUBE_ROOT_OF_UNITY.imag
    b = np.floor(height)
    x = plane.real + b / 2
    lower, upper = np.rint(x), np.rint(x + 0.5)
    use_upper = (x + 0.5 - upper) ** 2 + 0.75 * (height - b - 1) ** 2 < (
        x - lower
    ) ** 2 + 0.75 * (height - b) ** 2
    return np.where(use_upper, upper, lower).astype(np.int64), (b + use_upper).astype(
        np.int64
    )


def _build_face_frames() -> tuple[np.ndarray, np.ndarray]:
    """Return each face's centre, and its two plane axes as the real and imaginary parts of one vector."""
    lat, lon, azimuth = FACES.T
    centre = _to_vector(lon, lat)
    north = _to_vector(lon, lat + np.pi / 2)
    first_axis = (
        north * np.cos(azimuth)[:, None]
        + np.cross(north, centre) * np.sin(azimuth)[:, None]
    )
    return centre, first_axis + 1j * np.cross(centre, first_axis)


def _build_digit_pair_tables() -> tuple[np.ndarray, ...]:
    """Build lookup tables of digit pairs and carries by (a, b) modulo 7, and of every rotation of each pair."""
    coarse, fine = np.divmod(np.arange(49), 7)
    a, b = _nearest_lattice_point(
        _STEPS[coarse] * (3 + CUBE_ROOT_OF_UNITY) + _STEPS[fine]
    )
    order = np.argsort(a % 7 * 7 + b % 7)
    rotated = np.zeros((6, 8), np.int64)
    for rotation in range(6):
        rotated[rotation, HEXAGON_DIGITS] = np.roll(HEXAGON_DIGITS, -rotation)
    rotated_pairs = rotated[:, :, None] * 8 + rotated[:, None, :]
    return (
        (coarse * 8 + fine)[order],
        -(a // 7)[order],
        -(b // 7)[order],
        rotated_pairs.ravel(),
    )


def _build_face_adjacency() -> tuple[np.ndarray, np.ndarray]:
    """Return, for each edge of each face, the adjacent face and the index of the shared edge in that face."""
    heights = _plane_to_sphere(np.arange(20)[:, None], EDGE_MIDPOINTS[None, :])[..., 2]
    edge_pairs = np.argsort(heights, axis=None).reshape(-1, 2)
    adjacent = np.empty(60, np.int64)
    adjacent[edge_pairs] = edge_pairs[:, ::-1]
    return np.divmod(adjacent.reshape(20, 3), 3)


def _build_base_cell_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables from face and lattice point to the base cell and the digit rotation to its home face.

    The third table is the inverse: it maps a base cell and leading digit to a face, an origin and a rotation.
    """
    points = np.concatenate(
        [
            -2 * EDGE_MIDPOINTS,
            [0],
            SIXTH_ROOTS_OF_UNITY,
            SIXTH_ROOTS_OF_UNITY * (1 + SIXTH_ROOTS_OF_UNITY[1]),
        ]
    )
    a, b = _nearest_lattice_point(points)
    faces = np.arange(20)[:, None]
    heights = _unproject(faces, points[None, :])[..., 2]
    base_cell_ids = np.unique(-heights.round(6), return_inverse=True)[1].reshape(20, -1)
    base_cells = np.zeros((20, 5, 5), np.int64)
    rotations = np.zeros((20, 5, 5, 7), np.int64)
    base_cells[:, a, b] = base_cell_ids

    edge = _distances_beyond_edges(points).argmax(axis=1)
    off_home_face = np.take(HOME_FACES, base_cell_ids) != faces
    rotations[:, a, b] = (
        (3 + 2 * (_EDGE_BEHIND[faces, edge] - edge)) % 6 * off_home_face
    )[..., None]
    origins = np.zeros((len(HOME_FACES), 7, 3), complex)
    for base_cell, face in enumerate(HOME_FACES):
        origins[base_cell] = face, points[base_cell_ids[face] == base_cell][0], 1

    # Consecutive faces around a pentagon contain the cells of consecutive leading digits in PENTAGON_DIGITS.
    for base_cell in PENTAGONS:
        face = HOME_FACES[base_cell]
        for step, digit in enumerate(PENTAGON_DIGITS):
            corner = base_cell_ids[face].tolist().index(base_cell)
            inward = 2 * corner + 3
            origins[base_cell, digit] = (
                face,
                points[corner],
                SIXTH_ROOTS_OF_UNITY[(inward - HEXAGON_DIGITS.index(digit)) % 6],
            )
            for offset in (-1, 0, 1):
                local_dir = (inward + offset) % 6
                target_dir = HEXAGON_DIGITS.index(PENTAGON_DIGITS[(step + offset) % 5])
                rotations[face, a[corner], b[corner], HEXAGON_DIGITS[local_dir]] = (
                    target_dir - local_dir
                ) % 6
            face = _FACE_BEHIND[face, (corner + 1) % 3]
    return base_cells, rotations, origins


_SCALES = np.array(
    [7 ** (res // 2) * (2 - CUBE_ROOT_OF_UNITY) ** (res % 2) for res in range(16)]
)
_STEPS = np.array(
    [0, *(SIXTH_ROOTS_OF_UNITY[HEXAGON_DIGITS.index(digit)] for digit in range(1, 7))]
)
_CENTRES, _AXES = _build_face_frames()
_FACE_BEHIND, _EDGE_BEHIND = _build_face_adjacency()
_DIGIT_PAIRS, _CARRY_A, _CARRY_B, _TURNED_PAIRS = _build_digit_pair_tables()
_BASE_CELLS, _TURNS, _ORIGINS = _build_base_cell_tables()
