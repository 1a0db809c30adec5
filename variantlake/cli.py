"""Command line: run a named query over a folder of tables.

    python -m variantlake.cli QUERY FOLDER [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet. Queries that keep progress (streaming ingest) need
``spark.checkpoint.dir`` set on the session (``--conf`` style: ``--checkpoint``).
"""

from __future__ import annotations

import argparse

from .plans import ( evidence, export, keys, lab_files, loads,
                    quality, reviews, streaming, warehouse)

# Queries by name. Each takes (spark, folder) and returns a DataFrame.
QUERIES = {
    "extract_observations": warehouse.extract_observations,
    "classify_and_split_cohorts": warehouse.classify_and_split_cohorts,
    "cohort_qc_summary": warehouse.cohort_qc_summary,
    "extract_tumor_observations": warehouse.extract_tumor_observations,
    "clean_nulls": warehouse.clean_nulls,
    "classify_by_sample": warehouse.classify_by_sample,
    "classify_by_sample_extended": warehouse.classify_by_sample_extended,
    "class_counts": warehouse.class_counts,
    "frequency_keys": warehouse.frequency_keys,
    "top_genes": warehouse.top_genes,
    "cohort_site_counts": warehouse.cohort_site_counts,
    "tumor_groups": warehouse.tumor_groups,
    "top_genes_per_group": warehouse.top_genes_per_group,
    "gene_tissue_map": warehouse.gene_tissue_map,
    "code_dictionary": warehouse.code_dictionary,
    "actionable_somatic_genes": warehouse.actionable_somatic_genes,
    "clinical_warehouse_load": loads.clinical_warehouse_load,
    "lab_file_intake_report": lab_files.lab_file_intake_report,
    "lab_file_findings": lab_files.lab_file_findings,
    "ingest_mixed_exports": lab_files.ingest_mixed_exports,
    "coordinate_source_check": keys.coordinate_source_check,
    "sites_from_responses": keys.sites_from_responses,
    "duplicate_patients_report": reviews.duplicate_patients_report,
    "significance_review": reviews.significance_review,
    "cohort_allele_frequency_report": reviews.cohort_allele_frequency_report,
    "cohort_vs_study_genes": reviews.cohort_vs_study_genes,
    "rank_mutated_genes": reviews.rank_mutated_genes,
    "consolidate_warehouse": loads.consolidate_warehouse,
    "pathogenic_finding_alerts": streaming.pathogenic_finding_alerts,
    "variant_keys": keys.variant_keys,
    "transcript_changes": keys.transcript_changes,
    "gene_symbols": keys.gene_symbols,
    "annotation_worklist": keys.annotation_worklist,
    "harmonize_contigs": keys.harmonize_contigs,
    "best_alignment": keys.best_alignment,
    "project_to_genome": keys.project_to_genome,
    "genomic_sites": keys.genomic_sites,
    "site_transcript_changes": keys.site_transcript_changes,
    "recovered_sites": keys.recovered_sites,
    "genomic_sort": keys.genomic_sort,
    "filter_exportable": keys.filter_exportable,
    "resolve_sites": keys.resolve_sites,
    "match_somatic_catalog": evidence.match_somatic_catalog,
    "label_by_evidence": evidence.label_by_evidence,
    "somatic_evidence_classification": evidence.somatic_evidence_classification,
    "evidence_class_counts": evidence.evidence_class_counts,
    "metadata_quality_report": quality.metadata_quality_report,
    "metadata_error_rows": quality.metadata_error_rows,
    "completeness_profile": quality.completeness_profile,
    "rare_categories": quality.rare_categories,
    "conform_table": quality.conform_table,
    "load_patients": loads.load_patients,
    "load_samples": loads.load_samples,
    "load_reports": loads.load_reports,
    "link_findings_to_reports": loads.link_findings_to_reports,
    "cohort_vcf_export": export.cohort_vcf_export,
    "sites_vcf_export": export.sites_vcf_export,
    "genotype_vcf_export": export.genotype_vcf_export,
    "cohort_summary_from_vcf": export.cohort_summary_from_vcf,
    "lab_export_stream_ingest": streaming.lab_export_stream_ingest,
}


def main(argv: list[str] | None = None) -> None:
    from .session import build_session
    p = argparse.ArgumentParser(description="Run a variantlake query over a folder of tables.")
    p.add_argument("query", choices=sorted(QUERIES))
    p.add_argument("folder")
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master")
    p.add_argument("--checkpoint", help="shared folder for spark.checkpoint.dir")
    a = p.parse_args(argv)
    conf = {"spark.checkpoint.dir": a.checkpoint} if a.checkpoint else None
    spark = build_session(a.master, extra_conf=conf)
    df = QUERIES[a.query](spark, a.folder)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=80)


if __name__ == "__main__":
    main()
