"""DataFrame preprocessing operators and the skew-safe primitives they are built on."""
