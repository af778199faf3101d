-- uses: swept_haplotype_shares
SELECT isotype, swept['I'] AS swept_i, false AS swept_ii, false AS swept_iii, swept['IV'] AS swept_iv,
    swept['V'] AS swept_v, swept['X'] AS swept_x,
    shares['I'] AS i_hapshare, shares['II'] AS ii_hapshare, shares['III'] AS iii_hapshare,
    shares['IV'] AS iv_hapshare, shares['V'] AS v_hapshare, shares['X'] AS x_hapshare,
    swept_i::INT + swept_iv::INT + swept_v::INT + swept_x::INT AS swept_chroms
FROM (
    SELECT isotype, map(list(chrom), list(is_swept)) AS swept, map(list(chrom), list(hap_share)) AS shares
    FROM swept_haplotype_shares GROUP BY isotype
)
