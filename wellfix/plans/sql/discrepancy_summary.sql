FROM discrepancy_share POSITIONAL JOIN mean_center
