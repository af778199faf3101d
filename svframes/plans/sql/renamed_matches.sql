SELECT if(strain1 = 'PX174', 'RC301', strain1) AS strain1, if(strain2 = 'PX174', 'RC301', strain2) AS strain2,
    chrom, start_pos, stop_pos
FROM ibd_matches
