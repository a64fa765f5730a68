"""Writers for the EXT, AMET and STOK layouts and for partitioned stores."""
