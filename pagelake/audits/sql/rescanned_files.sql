FROM landing_rescan
