"""Column expressions: text, points, outlines, hexagonal cells, square tiles and planar distances."""
