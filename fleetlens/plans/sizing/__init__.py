"""Right-sizing: find over- and under-provisioned machines and recommend replacement types."""
